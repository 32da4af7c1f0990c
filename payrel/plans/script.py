"""Run a file of Spark SQL statements with named parameters, and publish the results atomically.

A comment such as ``-- name: ranking`` before a statement names its result; the default name is
``statement_<number>``. Statements that return no columns, such as ``CREATE VIEW``, publish nothing.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import (
    ParseException,
    PySparkException,
    QueryContext,
    QueryContextType,
)
from pyspark.sql import DataFrame, SparkSession

from payrel.sources.folders import HadoopFileSystem
from payrel.sources.store import Version, open_store
from payrel.sources.warehouse import register_star
from payrel.star import Star

# A line comment, block comment opener, quoted string or identifier, or other non-space character.
_TOKEN_PATTERN = re.compile(
    r"""--(?:\\\n|[^\r\n])* | /\* | (?<!\w)[rR](?:'[^']*'|"[^"]*") | `[^`]*`
      | '(?:[^'\\]|\\.)*+' | "(?:[^"\\]|\\.)*+" | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_NAME_PATTERN = re.compile(r"--\s*name:\s*(\w+)\s*", re.ASCII)
# Parquet has no type for an untyped NULL or a calendar interval.
_UNSUPPORTED_PARQUET_TYPES = ("void", "interval")


class ScriptError(ValueError):
    """Raised when a script fails to parse or run. The message starts with the file and line."""


@dataclass(frozen=True)
class Statement:
    """A SQL statement, without its semicolon, and its starting line number."""

    name: str
    text: str
    line: int


@dataclass(frozen=True)
class Script:
    """The ``text`` of a SQL file, and the ``path`` shown in error messages."""

    path: str
    text: str

    def statements(self) -> list[Statement]:
        """Return the statements in file order, ignoring semicolons in comments or quotes."""
        by_name, name, start = {}, None, None
        for token, offset in (*self._tokens(), (";", len(self.text))):
            if token == ";" and start is not None:
                name = name or f"statement_{len(by_name) + 1}"
                if name in by_name:
                    raise self.error(self._line_of(start), f"the name {name} is taken")
                by_name[name] = Statement(
                    name, self.text[start:offset].rstrip(), self._line_of(start)
                )
                name = start = None
            elif start is None and (name_match := _NAME_PATTERN.fullmatch(token)):
                name = name_match[1]
            elif start is None and not token.startswith(("--", ";")):
                start = offset
        return list(by_name.values())

    def error(self, line: int, message: str) -> ScriptError:
        return ScriptError(f"{self.path}:{line}: {message}")

    def _tokens(self) -> Iterator[tuple[str, int]]:
        """Yield each token and its offset, skipping block comments."""
        offset = 0
        while token := _TOKEN_PATTERN.search(self.text, offset):
            if token[0] in ("'", '"', "`"):
                raise self.error(
                    self._line_of(token.start()), f"this {token[0]} is never closed"
                )
            if token[0] == "/*":
                offset = self._end_of_comment(token.start())
            else:
                offset = token.end()
                yield token[0], token.start()

    def _end_of_comment(self, start: int) -> int:
        depth = 0
        for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(self.text, start):
            depth += 1 if delimiter[0] == "/*" else -1
            if not depth:
                return delimiter.end()
        raise self.error(self._line_of(start), "this comment is never closed")

    def _line_of(self, offset: int) -> int:
        return self.text.count("\n", 0, offset) + 1


def read_script(spark: SparkSession, path: str) -> Script:
    """Read a SQL script from a local path or a Hadoop filesystem URL."""
    text = (
        HadoopFileSystem(spark, path).read_text(path)
        if "://" in path
        else Path(path).read_text("utf-8")
    )
    return Script(path, text.removeprefix("\ufeff"))


def analyses_script() -> Script:
    """Load the eleven analyses as SQL, with the parameters ``minimum``, ``top`` and ``suspect``."""
    return _load_packaged_script("analyses.sql")


def weekly_review_script() -> Script:
    """Load the SQL for ``banks``, a week-over-week comparison for the week before ``:until``."""
    return _load_packaged_script("weekly_review.sql")


def run_script(
    star: Star,
    script: Script,
    target: str,
    parameters: Mapping[str, object] | None = None,
) -> Version:
    """Run the statements in order against ``star``, with a ``month`` column added to the payments.

    Spark binds each ``:parameter`` as a value, which prevents SQL injection. The results replace
    the previous run's. If a statement fails, ``ScriptError`` gives its line and nothing is replaced.
    """
    spark = star.txns.sparkSession
    statements = script.statements()
    register_star(star, with_month=True)
    draft = open_store(spark, target).blank_draft()
    for statement in statements:
        try:
            result = spark.sql(statement.text, dict(parameters or {}))
            if result.columns:
                draft.replace(statement.name, _to_parquet_compatible(result))
        except (PySparkException, Py4JJavaError) as error:
            raise script.error(*_describe_error(error, statement)) from error
    return draft.publish(script=script.path)


def _load_packaged_script(name: str) -> Script:
    return Script(name, (resources.files(__package__) / name).read_text("utf-8"))


def _to_parquet_compatible(df: DataFrame) -> DataFrame:
    """Cast unsupported types to string and suffix duplicate column names with their position."""
    names: list[str] = []
    for position, name in enumerate(df.columns, start=1):
        while name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    numbered = df.toDF(*map("c{}".format, range(len(names))))
    unsupported_columns = [
        name for name, dtype in numbered.dtypes if dtype in _UNSUPPORTED_PARQUET_TYPES
    ]
    typed = numbered.withColumns(
        {name: numbered[name].cast("string") for name in unsupported_columns}
    )
    return typed.toDF(*names)


def _describe_error(error: Exception, statement: Statement) -> tuple[int, str]:
    """Return a Spark error's script line and message, defaulting to the statement's first line."""
    message, line_offset = str(error), 0
    if isinstance(error, Py4JJavaError):
        message = error.java_exception.toString()
    elif isinstance(error, ParseException) and error._origin.line().isDefined():
        line_offset = error._origin.line().get() - 1
    elif contexts := [
        context for context in error.getQueryContext() if _is_in_statement(context)
    ]:
        line_offset = statement.text.count("\n", 0, contexts[0].startIndex())
    reason = message.strip().partition("\n")[0]
    return statement.line + line_offset, f"{statement.name} failed: {reason}"


def _is_in_statement(context: QueryContext) -> bool:
    """Return whether the context points to the statement itself, not a view or function it uses."""
    return context.contextType() == QueryContextType.SQL and not context.objectType()

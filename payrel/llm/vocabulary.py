"""Locate, read and validate JSON tokenizer files from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from payrel.llm.batches import PUNCTUATION, pretokenize

_PROBE_TEXT = "One word,\n\nthen 12 345.\r\n\tit's  (all) ; \n" + "".join(
    f"a{s}" for s in PUNCTUATION
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Return a tokenizer file's JSON text after validating that it can encode word by word.

    This requires byte-level BPE with no prefix space or dropout, whose special tokens are plain
    words. Any other file raises ``ValueError``, because token ids would differ from the library's.
    """
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if spec["model"]["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    if last_step["add_prefix_space"] or spec["model"].get("dropout"):
        raise ValueError(f"{path} adds a space to texts or skips merges at random")
    for token in spec["added_tokens"]:
        flags = (
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        pretokens = pretokenize(pa.array(token["content"].split(), pa.string()))[
            0
        ].to_pylist()
        if any(flags) or pretokens != [token["content"]]:
            raise ValueError(
                f"the special token {token['content']!r} is not a single plain word"
            )
    tokenizer = Tokenizer.from_str(text)
    expected, *pretokens = (
        [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(segment)]
        for segment in [
            _PROBE_TEXT,
            *pretokenize(pa.array([_PROBE_TEXT]))[0].to_pylist(),
        ]
    )
    if expected != sum(pretokens, []):
        raise ValueError(
            f"{path} has words that run on into white space or punctuation"
        )
    return text

"""Synthetic dimension tables containing no real users or merchants."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import concat, concat_ws, date_add, lit, row_number, split

from payrel.functions.draws import DEFAULT_SEED, SeededRandom
from payrel.profile import DEFAULT, Profile
from payrel.schema import LOOKUPS, MERCHANTS, USERS, Table
from payrel.star import Star
from payrel.synthesis.choices import generate_ids, with_random_choice
from payrel.workspace import literal_rows

DEFAULT_USERS = 2000
DEFAULT_MERCHANTS = 60
SIGNUP_SPAN = (dt.date(2022, 10, 1), dt.date(2025, 9, 30))

# Space-separated tokens used to build synthetic names.
_NAME_PREFIXES = (
    "Bra Cel Dov Esk Fen Gil Hov Ith Jor Kes Lum Mav Nel Orv Pim Quor Sev Tul Vash Wen"
)
_NAME_INFIXES = "a e i o u ala eri imo ova undi"
_GIVEN_NAME_SUFFIXES = "n ra th s lo vi"
_FAMILY_NAME_SUFFIXES = "vane dorn skel mund rith quist"
_CITY_SUFFIXES = "vad kot mere holm gath port"
_MERCHANT_SUFFIXES = "Traders Stores Works Depot Online Collective"


def packaged_code_lists(spark: SparkSession, profile: Profile = DEFAULT) -> Star:
    """Build a ``generate_dimensions`` template from a profile's lookups and merchant categories."""

    def build_lookup(table: Table) -> DataFrame:
        entries = profile.code_lists[table.name]
        rows = ([entry] if isinstance(entry, str) else entry for entry in entries)
        return literal_rows(
            spark, ((i, *row) for i, row in enumerate(rows, 1)), table.ddl
        )

    categories = ([category] for category in profile.code_lists["categories"])
    merchants = literal_rows(spark, categories, "category string")
    return Star(build_lookup).replacing(merchants=merchants)


def generate_dimensions(
    template: Star,
    num_users: int = DEFAULT_USERS,
    num_merchants: int = DEFAULT_MERCHANTS,
    seed: int = DEFAULT_SEED,
    signup_span: tuple[dt.date, dt.date] = SIGNUP_SPAN,
) -> Star:
    """Generate six dimensions: synthetic users and merchants, plus the template's lookup tables.

    All ids start at 1. Only the categories are taken from the template's merchants.
    """
    categories = template.merchants.select("category").dropna().distinct()
    tables = {table.name: _reassign_ids(template[table], table) for table in LOOKUPS}
    tables[USERS.name] = _generate_users(
        categories.sparkSession, num_users, seed, *signup_span
    )
    tables[MERCHANTS.name] = _generate_merchants(categories, num_merchants, seed)
    return Star.of(tables)


def _generate_users(
    spark: SparkSession, count: int, seed: int, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    rng = SeededRandom(USERS.key, seed)
    given_name = _random_word(rng, "given", _GIVEN_NAME_SUFFIXES)
    family_name = _random_word(rng, "family", _FAMILY_NAME_SUFFIXES)
    day_offset = rng.below("signup", (end_date - start_date).days + 1).cast("int")
    return generate_ids(spark, USERS.key, count).withColumns(
        {
            "name": concat_ws(" ", given_name, family_name),
            "city": _random_word(rng, "city", _CITY_SUFFIXES),
            "signup_date": date_add(lit(start_date), day_offset),
        }
    )


def _generate_merchants(categories: DataFrame, count: int, seed: int) -> DataFrame:
    rng = SeededRandom(MERCHANTS.key, seed)
    name = concat_ws(
        " ",
        _random_word(rng, "owner", _FAMILY_NAME_SUFFIXES),
        _random_token(rng, "trade", _MERCHANT_SUFFIXES),
    )
    ids = generate_ids(categories.sparkSession, MERCHANTS.key, count)
    return with_random_choice(ids.withColumn("merchant_name", name), categories, rng)


def _random_word(rng: SeededRandom, tag: str, suffixes: str) -> Column:
    token_groups = (_NAME_PREFIXES, _NAME_INFIXES, suffixes)
    return concat(
        *(
            _random_token(rng, f"{tag} {i}", choices)
            for i, choices in enumerate(token_groups)
        )
    )


def _random_token(rng: SeededRandom, tag: str, choices: str) -> Column:
    return rng.one_of(tag, split(lit(choices), " "))


def _reassign_ids(lookup_df: DataFrame, table: Table) -> DataFrame:
    new_id = row_number().over(Window.orderBy(table.key))
    return lookup_df.withColumn(table.key, new_id.cast("bigint"))

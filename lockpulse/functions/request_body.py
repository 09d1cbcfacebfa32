"""Validation of battery-check request bodies as staged JVM-side projections.

The three fields are read as VARIANT, which keeps each value's JSON type, so
the rules can tell the number 12 from the string "12" and ``false`` from
``"false"``; of a repeated key the last value counts. Everything runs in the JVM; no Python is called per row.

Rules, in order:

* the body is not exactly one JSON object (NULL, truncated, array, scalar, further text): ``malformed_body``;
* any of campaignId, userId, lockId is absent, null, false, "", a number
  equal to 0 or the string "0": ``missing_parameter``;
* campaignId is not a string UUID (either case), or userId/lockId is not a
  JSON integer, a number with zero fraction, or a string of ASCII digits,
  within 64-bit range: ``invalid_parameter``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockpulse.functions.patterns import UUID_RE

FIELDS = ("campaignId", "userId", "lockId")

MALFORMED = "malformed_body"
MISSING = "missing_parameter"
INVALID = "invalid_parameter"

#: What Spark would otherwise accept beside JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LONG_LIMIT = 9.223372036854775807e18


def _is_numeric(kind: Column) -> Column:
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def is_one_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's JSON functions ignore what follows the first value. Put in a list before a number that the text can't
    know, the text is one value only if the list then has two items, of which that number is the second.
    """
    mark = F.xxhash64(body).cast("string")
    items = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & (F.size(items) == 2) & (F.element_at(items, -1) == mark), F.lit(False))


def read_ids(df: DataFrame, body: str = "body") -> DataFrame:
    """Replace each request body by what it says.

    ``_obj``: it is a JSON object; ``_missing``: an id is missing; ``_campaign``, ``_user``, ``_lock``: the
    well-formed ids, whatever the others are; NULL where missing. The work is split into successive
    projections (parse once, extract each field once, type it once) so every
    step is evaluated a single time per row and stays small enough for
    whole-stage code generation.
    """
    keep = [c for c in df.columns if c != body]
    parsed = df.select(
        *keep,
        is_one_object(F.col(body)).alias("_obj"),
        F.from_json(F.col(body), ", ".join(f"{name} variant" for name in FIELDS), STRICT).alias("_v"),
    )
    fields = parsed.select(
        *keep, "_obj", *[F.when(F.col("_obj"), F.col("_v")[name]).alias(f"_f{i}") for i, name in enumerate(FIELDS)]
    )
    typed = fields.select(
        *keep,
        "_obj",
        *[
            expr
            for i in range(len(FIELDS))
            for expr in (
                F.col(f"_f{i}").isNull().alias(f"_absent{i}"),
                F.call_function("is_variant_null", F.col(f"_f{i}")).alias(f"_null{i}"),
                F.call_function("schema_of_variant", F.col(f"_f{i}")).alias(f"_kind{i}"),
                F.call_function("try_variant_get", F.col(f"_f{i}"), F.lit("$"), F.lit("string")).alias(f"_text{i}"),
                F.call_function("try_variant_get", F.col(f"_f{i}"), F.lit("$"), F.lit("double")).alias(f"_dbl{i}"),
                F.call_function("try_variant_get", F.col(f"_f{i}"), F.lit("$"), F.lit("bigint")).alias(f"_int{i}"),
            )
        ],
    )

    def falsy(i: int) -> Column:
        kind, text = F.col(f"_kind{i}"), F.col(f"_text{i}")
        return F.coalesce(
            F.col(f"_absent{i}")
            | F.col(f"_null{i}")
            | ((kind == "BOOLEAN") & (text == "false"))
            | ((kind == "STRING") & text.isin("", "0"))
            | (_is_numeric(kind) & (F.col(f"_dbl{i}") == 0)),
            F.lit(False),
        )

    def id_value(i: int) -> Column:
        kind, text, dbl = F.col(f"_kind{i}"), F.col(f"_text{i}"), F.col(f"_dbl{i}")
        integral_text = F.regexp_extract(text, r"^(-?[0-9]+)(\.0+)?\z", 1)
        return (
            F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.col(f"_int{i}"))
            .when(kind.startswith("DECIMAL") & (integral_text != ""), integral_text.try_cast("bigint"))
            .when(
                kind.isin("FLOAT", "DOUBLE") & (dbl == F.floor(dbl)) & (F.abs(dbl) < _LONG_LIMIT),
                dbl.cast("bigint"),
            )
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
        )

    campaign = F.when((F.col("_kind0") == "STRING") & F.col("_text0").rlike(UUID_RE), F.lower(F.col("_text0")))
    return typed.select(
        *keep,
        "_obj",
        (falsy(0) | falsy(1) | falsy(2)).alias("_missing"),
        F.when(~falsy(0), campaign).alias("_campaign"),
        F.when(~falsy(1), id_value(1)).alias("_user"),
        F.when(~falsy(2), id_value(2)).alias("_lock"),
    )


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add campaign_id, user_id, lock_id and reject_reason for each request body.

    Valid bodies get the three ids and a NULL reason; rejected bodies get NULL
    ids and the first reason that applies.
    """
    keep = [c for c in df.columns if c != body]
    values = read_ids(df, body)
    reason = (
        F.when(~F.col("_obj"), F.lit(MALFORMED))
        .when(F.col("_missing"), F.lit(MISSING))
        .when(F.col("_campaign").isNull() | F.col("_user").isNull() | F.col("_lock").isNull(), F.lit(INVALID))
    )
    decided = values.select(*keep, "_campaign", "_user", "_lock", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return decided.select(
        *keep,
        F.when(ok, F.col("_campaign")).alias("campaign_id"),
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_lock")).alias("lock_id"),
        "reject_reason",
    )

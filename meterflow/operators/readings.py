"""Typing raw readings and routing values to work and load.

Raw readings come as seven text columns (CSV lines) or as a text array (topic
records, documents). ``parse_readings`` applies the typing rules of
:mod:`meterflow.functions.fields` and handles invalid lines in one of three
ways: ``fail`` stops the job at the first bad line, ``drop`` leaves it out and
``flag`` keeps it with the name of the first bad field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterflow.functions import fields as ff
from meterflow.schema import LOAD, READING_FIELDS, WORK

ERROR = "error"


def raw_columns(df: DataFrame, array_col: str | None = None) -> dict[str, Column]:
    """Text of the seven fields, from named columns or the first seven array elements."""
    if array_col is not None:
        return ff.fields_from_array(F.col(array_col))
    return {name: F.col(name).cast("string") for name in READING_FIELDS}


def parse_readings(
    df: DataFrame,
    on_error: str = "fail",
    keep: Sequence[str] = (),
    array_col: str | None = None,
    location: Sequence[str] = (),
    observation: Observation | None = None,
) -> DataFrame:
    """Type raw readings into ``keep`` columns plus the seven typed fields.

    on_error:
      ``fail``  the job raises on the first invalid line, naming it by ``location``
                columns when given; every field is checked, used later or not.
      ``drop``  invalid lines are left out.
      ``flag``  every line stays; typed fields are NULL on invalid lines and
                ``error`` names the first bad field.
    observation: when given, counts ``n_rows`` and ``n_invalid`` while the job runs,
      without a second pass over the data.
    """
    raw = raw_columns(df, array_col)
    typed = ff.typed_fields(raw)
    staged = df.select(
        *keep,
        *[typed[name].alias(name) for name in READING_FIELDS],
        ff.first_bad_field(typed).alias(ERROR),
    )
    if observation is not None:
        staged = staged.observe(
            observation,
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.col(ERROR)).alias("n_invalid"),
        )
    out = [*keep, *READING_FIELDS]
    if on_error == "drop":
        # A 0-or-1 row generator instead of a filter: a filter would be pushed
        # below the typing projection and evaluate every field rule twice.
        kept = F.when(F.col(ERROR).isNull(), F.array(F.struct(*out))).otherwise(F.array())
        return staged.select(F.inline(kept))
    if on_error == "flag":
        valid = F.col(ERROR).isNull()
        return staged.select(
            *keep, *[F.when(valid, F.col(n)).alias(n) for n in READING_FIELDS], ERROR
        )
    if on_error == "fail":
        where = (
            F.concat_ws(":", *[F.col(c).cast("string") for c in location])
            if location
            else F.lit("a line")
        )
        message = F.concat(
            F.lit("invalid reading at "), where, F.lit(": bad field "), F.col(ERROR)
        )
        return staged.filter(
            F.when(F.col(ERROR).isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
        ).select(*out)
    raise ValueError(f"on_error must be fail, drop or flag, not {on_error!r}")


def split_by_property(readings: DataFrame) -> DataFrame:
    """Add ``work`` (value when property is 0) and ``load`` (value when property is 1)."""
    return readings.withColumns(
        {
            "work": F.when(F.col("property") == WORK, F.col("value")),
            "load": F.when(F.col("property") == LOAD, F.col("value")),
        }
    )


def conform_events_readings(events: DataFrame) -> DataFrame:
    """Map an events table (event_id, ts, user_id, event_type, value, props) onto readings.

    property: 0 for purchase or signup, 1 for view or click, else 2. plug_id is the
    integer at ``$.k`` of props modulo 4, household_id is user_id modulo 5 and
    house_id user_id divided by 5, truncated. A NULL or unparsable input gives NULL
    in that column only.
    """
    ts_type = events.schema["ts"].dataType.typeName()
    if ts_type == "timestamp_ntz":
        micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    else:
        micros = F.unix_micros(F.col("ts"))
    seconds = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    k = F.get_json_object(F.col("props"), "$.k").try_cast("int")
    user = F.col("user_id")
    return events.select(
        F.col("event_id").cast("bigint").alias("id"),
        seconds.alias("timestamp"),
        F.col("value").cast("float").alias("value"),
        F.when(F.col("event_type").isin("purchase", "signup"), F.lit(WORK))
        .when(F.col("event_type").isin("view", "click"), F.lit(LOAD))
        .otherwise(F.lit(2))
        .alias("property"),
        (k % 4).alias("plug_id"),
        (user % 5).try_cast("int").alias("household_id"),
        F.expr("user_id div 5").try_cast("int").alias("house_id"),
    )

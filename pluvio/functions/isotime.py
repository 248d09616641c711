"""ISO-8601 text to epoch milliseconds, as a pure Spark expression.

Accepted forms (the date alone, or date, one ``T`` or space, then a time):

* calendar dates ``YYYY-MM-DD`` / ``YYYYMMDD``; alone also ``YYYY-MM`` and ``YYYY``
* ordinal dates ``YYYY-DDD`` / ``YYYYDDD``
* week dates ``YYYY-Www-D`` / ``YYYYWwwD``; alone also ``YYYY-Www`` / ``YYYYWww``
* times ``hh``, ``hh:mm``, ``hh:mm:ss`` or the basic ``hhmm``, ``hhmmss``, with an
  optional fraction after the seconds (``.`` or ``,``, truncated to ms) and an
  optional offset ``Z``, ``±hh``, ``±hhmm`` or ``±hh:mm``; ``24:00`` is the
  next midnight.

A value without an offset is read as UTC.  Anything else, or a date or time
that does not exist (``2010-02-30``, ``25:00``), gives NULL.

One regular expression checks the shape of the whole string; every field is
then cut out with ``substr``/``instr`` and checked with integer arithmetic,
so the per-row cost is one regex match plus cheap string operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.schemas import DAY_MS

#: Hours, minutes and seconds in one form throughout, a fraction, and an offset.
_TIME = r"[0-9]{2}(?:(:?)[0-9]{2}(?:\5[0-9]{2}(?:[.,][0-9]+)?)?)?(?:[Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?"
_DATE = r"[0-9]{4}(?:(-?)[0-9]{2}\2[0-9]{2}|-?[0-9]{3}|(-?)W[0-9]{2}\3[1-7])"
#: A full date (group 1), which any one ASCII character and a time may follow, or a date of less precision.
_SHAPE = r"^(?:(" + _DATE + r")(?:[\x00-\x7F](" + _TIME + r"))?|[0-9]{4}(?:-[0-9]{2}|-?W[0-9]{2})?)\z"


def _num(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def _first_pos(text: Column, chars: str) -> Column:
    """1-based position of the first of ``chars`` in ``text``, NULL when none occurs."""
    return F.least(*[F.nullif(F.instr(text, c), F.lit(0)) for c in chars])


def _make(year: Column, month, day) -> Column:
    month = month if isinstance(month, Column) else F.lit(month)
    day = day if isinstance(day, Column) else F.lit(day)
    return F.unix_date(F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"))


def _week_start(year: Column) -> Column:
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.unix_date(jan4) - F.weekday(jan4)


def _is_week(year: Column, week: Column) -> Column:
    """Whether the year has that ISO week: 28 December always lies in the last one."""
    last = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    return week.between(1, last)


def with_epoch_ms(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: epoch ms of the ISO-8601 text in ``text_col``, NULL if invalid.

    The parse runs as a few chained projections; every intermediate value is
    a column computed once per row, so the plan stays small and the regex
    runs once.
    """
    p = "__iso_"

    def c(name: str) -> Column:
        return F.col(p + name)

    text = F.col(text_col)
    steps = [
        {"s": text, "full": F.regexp_extract(text, _SHAPE, 1),
         "ok": F.regexp_like(text, F.lit(_SHAPE)) & (F.substring(text, 1, 4) != F.lit("0000"))},
        {"date": F.when(c("full") == "", c("s")).otherwise(c("full")),
         "time": F.when((c("full") != "") & (F.length(c("s")) > F.length(c("full"))),
                        F.substring(c("s"), F.length(c("full")) + 2, F.lit(1 << 20)))},
        {"digits": F.regexp_replace(F.replace(c("date"), F.lit("-"), F.lit("")), "W", ""),
         "week": F.instr(c("date"), "W") > 0,
         "zpos": _first_pos(c("time"), "Zz+-")},
        {"n": F.length(c("digits")), "y": _num(c("digits"), 1, 4), "m2": _num(c("digits"), 5, 2),
         "d2": _num(c("digits"), 7, 2), "doy": _num(c("digits"), 5, 3), "wd": _num(c("digits"), 7, 1),
         "clock": F.when(c("zpos").isNull(), c("time")).otherwise(F.substring(c("time"), F.lit(1), c("zpos") - 1)),
         "zone": F.when(c("zpos").isNotNull(), F.substring(c("time"), c("zpos"), F.lit(8))).otherwise(F.lit(""))},
        {"fpos": _first_pos(c("clock"), ".,"), "zdigits": F.replace(c("zone"), F.lit(":"), F.lit("")),
         "utc": c("zone").isin("", "Z", "z")},
        {"main": F.replace(F.when(c("fpos").isNull(), c("clock")).otherwise(F.substring(c("clock"), F.lit(1), c("fpos") - 1)),
                           F.lit(":"), F.lit("")),
         "frac": F.when(c("fpos").isNotNull(), F.substring(c("clock"), c("fpos") + 1, F.lit(1 << 20))).otherwise(F.lit("")),
         "oh": F.when(c("utc"), F.lit(0)).otherwise(_num(c("zdigits"), 2, 2)),
         "om": F.when(c("utc"), F.lit(0)).otherwise(F.coalesce(_num(c("zdigits"), 4, 2), F.lit(0))),
         "sign": F.when(F.substring(c("zone"), 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))},
        {"hh": _num(c("main"), 1, 2), "mi": F.coalesce(_num(c("main"), 3, 2), F.lit(0)),
         "ss": F.coalesce(_num(c("main"), 5, 2), F.lit(0)),
         "ms": F.substring(F.rpad(c("frac"), 3, "0"), 1, 3).try_cast("int"),
         "fz": F.length(F.replace(c("frac"), F.lit("0"), F.lit(""))) == 0,
         "days": (
             F.when((c("n") == 8) & ~c("week"), _make(c("y"), c("m2"), c("d2")))
             .when((c("n") == 7) & c("week") & _is_week(c("y"), c("m2")), _week_start(c("y")) + (c("m2") - 1) * 7 + c("wd") - 1)
             .when((c("n") == 7) & ~c("week") & (c("doy") >= 1) & (c("doy") <= F.lit(365) + _is_leap(c("y")).cast("int")),
                   _make(c("y"), 1, 1) + c("doy") - 1)
             .when((c("n") == 6) & c("week") & _is_week(c("y"), c("m2")), _week_start(c("y")) + (c("m2") - 1) * 7)
             .when((c("n") == 6) & ~c("week"), _make(c("y"), c("m2"), 1))
             .when(c("n") == 4, _make(c("y"), 1, 1))
         )},
    ]
    zone_ok = ((c("oh") == 0) & (c("om") == 0)) | ((c("oh") <= 23) & (c("om") <= 59))
    clock_ok = (
        ((c("hh") <= 23) | ((c("hh") == 24) & (c("mi") == 0) & (c("ss") == 0) & c("fz")))
        & (c("mi") <= 59) & (c("ss") <= 59)
    )
    tod = F.when(c("time").isNull(), F.lit(0).cast("long")).when(
        zone_ok & clock_ok,
        c("hh").cast("long") * 3_600_000 + c("mi") * 60_000 + c("ss") * 1000 + c("ms")
        - c("sign") * (c("oh") * 60 + c("om")) * 60_000,
    )
    out = df
    for step in steps:
        out = out.withColumns({p + k: v for k, v in step.items()})
    out = out.withColumn(p + "tod", tod)
    result = F.when(c("ok") & c("days").isNotNull() & c("tod").isNotNull(), c("days").cast("long") * DAY_MS + c("tod"))
    out = out.withColumn(out_col, result)
    return out.drop(*[name for name in out.columns if name.startswith(p)])


def iso8601_to_epoch_ms(df: DataFrame, text_col: str, out_col: str = "epoch_ms") -> DataFrame:
    """Alias of :func:`with_epoch_ms` for ``DataFrame.transform`` pipelines."""
    return with_epoch_ms(df, text_col, out_col)

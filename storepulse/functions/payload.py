"""Coercion of loosely typed JSON request bodies into typed columns.

Bodies are parsed once into Spark's ``VARIANT`` type.  Unlike ``from_json``,
a variant tells a missing key (SQL NULL) from a JSON ``null`` (a variant
null), and keeps the JSON type of each value, so the webhook rules can be
stated exactly:

* integers: missing is invalid; ``null``, ``""`` and blank strings are 0;
  ``true``/``false`` are 1/0; a number, or a string holding a decimal number
  after trimming, is its value when whole; anything else is invalid.  A whole
  value beyond the column's range is valid but cannot be stored.
* texts: missing and ``null`` are ``""``; strings are trimmed of Unicode white
  space; numbers and booleans become their shortest text; lists and objects
  are invalid (NULL).
* dates: missing, ``null``, ``""``, ``false`` and ``0`` mean "received now";
  ISO-8601 text is its instant (UTC when it has no offset); anything else
  cannot be stored.

A malformed body, a body that repeats a key and a body that is not an object
all behave as ``{}``.

The work is done in a few projections, each computing every field's next
value once as a column, so generated code stays small however many fields a
flow has.  For an integer field ``f`` the result columns are ``f`` (typed
value, NULL unless whole and in range), ``f__number`` (JS-style numeric value
as a double), ``f__whole``, ``f__storable``, ``f__provided``, ``f__blank``
(sent as JSON null or ``""``) and ``f__raw`` (value kept in validation-error
audit rows).  Text fields give ``f`` and ``f__raw`` (the untrimmed string);
date fields give ``f`` and ``f__storable``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import trim_unicode

# A decimal number as accepted in numeric strings: sign, digits, fraction, exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An optional minus and digits: raw integers kept in validation-error audit rows.
RAW_INTEGER_PATTERN = r"^-?\d+\z"
# ISO-8601 date, optionally with time, fraction and offset.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
               r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?$")
_OFFSET_PATTERN = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def parse_body(body: Column) -> Column:
    """The body as a variant; NULL for null, empty, malformed or duplicate-key JSON.

    The parser ignores what follows the first value.  A body is therefore read
    inside an object, and only if it also stands alone inside a list.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    return F.when(alone, F.try_variant_get(inside, "$.body", "variant"))


def _shortest(number: Column) -> Column:
    """Scientific notation without a needless ``.0``, as in 1e-7 and 1e+21."""
    text = F.regexp_replace(number.cast("string"), r"\.0E", "E")
    return F.replace(F.regexp_replace(text, r"E(\d)", "e+$1"), F.lit("E"), F.lit("e"))


def coerce_fields(df: DataFrame, body: str, integers: dict[str, str],
                  texts: list[str], dates: list[str], received_at: str,
                  moneys: list[str] | None = None) -> DataFrame:
    """Add the coerced columns of the named top-level fields of ``body`` (a JSON
    text column, or an already parsed variant column).

    ``integers`` maps field name to target type (``bigint`` or ``int``).
    ``moneys`` are amounts with at most two decimal places, stored as
    ``decimal(10,2)``: ``f`` (NULL unless valid and in range), ``f__number``
    (exact decimal value), ``f__valid`` (a number with at most two decimals)
    and ``f__storable``.
    Each stage keeps only the columns later stages read, so every stage's
    generated code stays small enough to be split into methods.
    """
    moneys = moneys or []
    names = [*integers, *texts, *dates, *moneys]
    base = list(df.columns)
    c = F.col

    # 1. parse once (a variant column is used as it is); read each field's
    #    JSON type and its text and numeric views
    v = c(body) if dict(df.dtypes)[body] == "variant" else parse_body(c(body))
    df = df.select(*base, *[F.try_variant_get(v, f"$.{n}", "variant").alias(f"{n}__v")
                            for n in names])
    stage = []
    for n in names:
        fv = c(f"{n}__v")
        stage += [F.schema_of_variant(fv).alias(f"{n}__t"),
                  F.try_variant_get(fv, "$", "string").alias(f"{n}__s"),
                  (fv.isNull() | F.is_variant_null(fv)).alias(f"{n}__empty"),
                  fv.isNotNull().alias(f"{n}__provided"),
                  F.try_variant_get(fv, "$", "double").alias(f"{n}__d")]
    df = df.select(*base, *stage)

    # 2. white-space trimmed texts, computed once per field
    carried = [col for col in df.columns if col not in base]
    df = df.select(*base, *carried,
                   *[trim_unicode(c(f"{n}__s")).alias(f"{n}__trim") for n in names])

    # 3. JS-style numbers, texts and parsed dates
    keep = []
    stage = []
    for n in integers:
        t, s, trimmed = c(f"{n}__t"), c(f"{n}__s"), c(f"{n}__trim")
        is_string = t == F.lit("STRING")
        digits = (F.when(c(f"{n}__provided") & c(f"{n}__empty"), "0")
                  .when(t == "BOOLEAN", F.when(s == "true", "1").otherwise("0"))
                  .when(is_string & (trimmed == ""), "0")
                  .when(is_string | t.rlike(_NUMERIC_TYPES), F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)))
        stage.append(digits.alias(f"{n}__digits"))
        keep += [f"{n}__t", f"{n}__s", f"{n}__provided"]
        stage.append(F.coalesce((c(f"{n}__provided") & c(f"{n}__empty"))
                                | (is_string & (s == "")), F.lit(False)).alias(f"{n}__blank"))
    for n in moneys:
        t, s, trimmed = c(f"{n}__t"), c(f"{n}__s"), c(f"{n}__trim")
        is_string = t == F.lit("STRING")
        exact = (F.when(t.rlike(_NUMERIC_TYPES), s.try_cast("decimal(38,6)"))
                 .when(is_string & trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("decimal(38,6)")))
        stage.append(exact.alias(f"{n}__number"))
        keep.append(f"{n}__provided")
        stage.append(F.coalesce((c(f"{n}__provided") & c(f"{n}__empty"))
                                | (is_string & (s == "")), F.lit(False)).alias(f"{n}__blank"))
    for n in texts:
        t, s, d = c(f"{n}__t"), c(f"{n}__s"), c(f"{n}__d")
        whole_text = F.when((d % 1 == 0) & (F.abs(d) < F.lit(1e21)),
                            d.try_cast("decimal(38,0)").cast("string"))
        number_text = (F.when(t == "BIGINT", s)
                       .when((F.abs(d) >= 1e21) | (F.abs(d) < 1e-6) & (d != 0), _shortest(d))
                       .when(t.startswith("DECIMAL"), F.coalesce(whole_text, F.regexp_replace(s, r"0+$", "")))
                       .otherwise(F.coalesce(whole_text, F.regexp_replace(  # 17 digits from the sixth place on
                           d.cast("string").try_cast("decimal(38,22)").cast("string"), r"0+$", ""))))
        text = (F.when(c(f"{n}__empty"), F.lit(""))
                .when(t == "STRING", c(f"{n}__trim"))
                .when(t == "BOOLEAN", s)
                .when(t.rlike(_NUMERIC_TYPES), number_text))
        stage += [text.alias(n), F.when(t == "STRING", s).alias(f"{n}__raw")]
    for n in dates:
        t, s, text = c(f"{n}__t"), c(f"{n}__s"), c(f"{n}__trim")
        full = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(?=$|[Zz+-])", "$1:00")  # seconds may be missing
        normalized = (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(text, F.lit("T00:00:00Z")))
                      .when(text.rlike(_OFFSET_PATTERN), full).otherwise(F.concat(full, F.lit("Z"))))
        parsed = F.when(text.rlike(ISO_PATTERN), normalized.try_cast("timestamp"))
        falsy = F.coalesce(
            c(f"{n}__empty")
            | ((t == "STRING") & (s == ""))
            | ((t == "BOOLEAN") & (s == "false"))
            | (t.rlike(_NUMERIC_TYPES) & (c(f"{n}__d") == 0)),
            F.lit(False))
        value = F.when(falsy, c(received_at)).when(t == "STRING", parsed)
        stage += [value.alias(n), falsy.alias(f"{n}__falsy")]
    df = df.select(*base, *keep, *stage)

    # 4. integers as digits and a decimal shift, so that no digit is rounded
    done = [col for col in df.columns if col not in base and not col.endswith("__digits")]
    stage = []
    for n in integers:
        text = c(f"{n}__digits")
        fraction = F.regexp_extract(text, r"\.(\d*)", 1)
        exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?\d+)$", 1).try_cast("int"), F.lit(0))
        exponent = F.when(text.rlike(r"[eE][+]?\d{9}"), 1000).when(text.rlike(r"[eE]-\d{9}"), -1000).otherwise(exponent)
        stage += [F.concat(F.regexp_extract(text, r"^[+-]?(\d*)", 1), fraction).alias(f"{n}__all"),
                  (exponent - F.length(fraction)).alias(f"{n}__shift"),
                  text.startswith("-").alias(f"{n}__negative"),
                  text.try_cast("double").alias(f"{n}__number")]
    df = df.select(*base, *done, *stage)

    # 5. integer validity and range; date storability
    done = [col for col in df.columns if col not in base
            and not col.endswith(("__all", "__shift", "__negative"))]
    stage = []
    for n, target in integers.items():
        digits, shift = c(f"{n}__all"), c(f"{n}__shift")
        size = F.length(digits)
        ahead = F.greatest(size + shift, F.lit(0))  # digits before the decimal point
        whole = digits.rlike("^0*$") | (shift >= 0) | F.substring(digits, ahead + 1, size).rlike("^0*$")
        value = F.when(digits.rlike("^0*$"), "0").when(
            shift >= 0, F.concat(digits, F.repeat(F.lit("0"), F.least(shift, F.lit(40))))).otherwise(
            F.concat(F.lit("0"), F.substring(digits, F.lit(1), ahead)))
        exact = F.concat(F.when(c(f"{n}__negative"), "-").otherwise(""), value).try_cast("decimal(38,0)")
        limit = F.lit(str(LIMITS[target])).cast("decimal(38,0)")
        stage += [F.coalesce(whole, F.lit(False)).alias(f"{n}__whole"), exact.alias(f"{n}__exact"),
                  F.coalesce((exact >= -limit) & (exact < limit), F.lit(False)).alias(f"{n}__inrange")]
    for n in dates:
        stage.append((c(f"{n}__falsy") | c(n).isNotNull()).alias(f"{n}__storable"))
    for n in moneys:
        num = c(f"{n}__number")
        valid = F.coalesce(num.isNotNull() & (num == F.round(num, 2)), F.lit(False))
        storable = F.coalesce(F.abs(num) < F.lit(10 ** 8), F.lit(True))
        stage += [valid.alias(f"{n}__valid"), storable.alias(f"{n}__storable"),
                  F.when(valid & storable, num.cast("decimal(10,2)")).alias(n)]
    df = df.select(*base, *done, *stage)

    # 6. typed values and raw audit values
    out = [col for col in df.columns if col not in base
           and not col.endswith(("__t", "__s", "__exact", "__falsy", "__inrange"))]
    stage = []
    for n, target in integers.items():
        t, s = c(f"{n}__t"), c(f"{n}__s")
        whole, in_range = c(f"{n}__whole"), c(f"{n}__inrange")
        typed = F.when(whole & in_range, c(f"{n}__exact")).try_cast("bigint")
        raw_number = F.when(t.rlike(_NUMERIC_TYPES) & whole & in_range, typed)
        raw_string = F.when((t == "STRING") & s.rlike(RAW_INTEGER_PATTERN), s.try_cast(target))
        stage += [
            F.when(whole & in_range, typed).cast(target).alias(n),
            (~(whole & ~in_range)).alias(f"{n}__storable"),
            F.coalesce(raw_number, raw_string).try_cast(target).alias(f"{n}__raw"),
        ]
    return df.select(*base, *out, *stage)

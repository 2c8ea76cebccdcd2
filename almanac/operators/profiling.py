"""Column profiling and warehouse type inference.

A data frame is profiled in one aggregate pass: for every column, whether any value
is missing (null, or NaN in a floating column), whether every present number is whole,
whether the present numbers fit in 32 bits, whether an infinity occurs and the widest
text in UTF-8 bytes. The aggregate can be grouped (one profile per batch) and can be
restricted to the rows that satisfy a condition, while still producing a profile for
groups that have no such rows. All statistics are partial aggregates, so a hot group
is combined on the map side before anything is shuffled.

From the profile a warehouse type is inferred by the first matching rule:
date ``DATE``; text ``VARCHAR(width)``; boolean ``BOOLEAN``; timestamp ``TIMESTAMP``;
numbers ``INT`` when all present values are whole and fit in 32 bits, ``BIGINT`` when
whole but wider, otherwise ``DECIMAL(18, 4)``. A column with no present value is
``INT``. Infinities are never whole. Integer columns are judged by their type: 32-bit
and narrower integers are ``INT`` and 64-bit integers stay ``BIGINT``, so an id column
does not change type with the values of one extract; floating and decimal columns are
judged by their values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
BIGINT_END = 2.0**63  # the first double above every 64-bit integer
DECIMAL_SQL = "DECIMAL(18, 4)"
DECIMAL_LIMIT = 1e14  # DECIMAL(18, 4) holds 14 digits before the point
DEFAULT_TEXT_WIDTH = 400
# Text that the warehouse load treats as missing.
NULL_TOKENS = ("NA", "")
INFINITY = float("inf")

# Fields of one column's profile, in order.
PROFILE_FIELDS = (
    "position",
    "column_name",
    "source_type",
    "kind",
    "has_nulls",
    "all_whole",
    "fits_int",
    "has_infinity",
    "max_bytes",
)

_NUMBER_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def column_kind(dtype: T.DataType) -> str:
    """Classify a Spark type as number, text, date, timestamp, boolean or nested."""
    if isinstance(dtype, _NUMBER_TYPES):
        return "number"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "nested"


def quoted(name: str) -> Column:
    """A column reference that is safe for any column name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dtype: T.DataType) -> bool:
    """Whether a type is a floating-point type."""
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating column."""
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    name: str
    dtype: T.DataType

    @property
    def kind(self) -> str:
        return column_kind(self.dtype)

    @property
    def source_type(self) -> str:
        return self.dtype.simpleString()


def sql_type_for(kind: str, all_whole: Column, fits_int: Column, text_width: int) -> Column:
    """The warehouse type of one profiled column, as a Column expression."""
    fixed = {
        "date": "DATE",
        "text": f"VARCHAR({text_width})",
        "boolean": "BOOLEAN",
        "timestamp": "TIMESTAMP",
    }
    if kind in fixed:
        return F.lit(fixed[kind])
    return (
        F.when(all_whole & fits_int, F.lit("INT"))
        .when(all_whole, F.lit("BIGINT"))
        .otherwise(F.lit(DECIMAL_SQL))
    )


def out_of_range(column: Column) -> Column:
    """Whether a profiled column holds a number that its inferred type can't."""
    end = F.when(column["sql_type"] == "BIGINT", BIGINT_END).when(column["sql_type"] == DECIMAL_SQL, DECIMAL_LIMIT)
    return F.coalesce(column["largest"] >= end, F.lit(False))


class Profile:
    """Profile of ``columns`` of ``df``, optionally per group of ``by`` columns.

    ``where`` limits the statistics to matching rows; groups without matching rows
    still appear, with zero rows and all-missing columns. ``keep_wide`` types 64-bit
    integer columns BIGINT whatever their values.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        by: Sequence[str] = (),
        where: Column | None = None,
        text_width: int = DEFAULT_TEXT_WIDTH,
        keep_wide: bool = False,
    ):
        self.keep_wide = keep_wide
        fields = {f.name: f.dataType for f in df.schema.fields}
        names = list(columns) if columns is not None else [f.name for f in df.schema.fields]
        self.specs = [ColumnSpec(i + 1, n, fields[n]) for i, n in enumerate(names)]
        for spec in self.specs:
            if spec.kind == "nested":
                raise ValueError(f"column {spec.name!r} has nested type {spec.source_type}, which has no warehouse type")
        self.df = df
        self.by = list(by)
        self.where = where
        self.text_width = text_width

    def _column_stats(self, slot: int, spec: ColumnSpec) -> dict[str, Column]:
        """The aggregates one column needs, as flat named outputs. Statistics that a
        column's type already decides are constants added after the aggregate, which
        keeps the aggregate narrow enough for whole-stage code generation."""
        c = quoted(spec.name)
        missing = is_missing(c, spec.dtype)
        present = ~missing
        out = {"has_nulls": F.bool_or(missing)}
        if isinstance(spec.dtype, T.LongType) and not self.keep_wide:
            out["fits_int"] = F.bool_and(F.when(present, (c >= INT_MIN) & (c <= INT_MAX)))
        if spec.kind == "number" and not isinstance(spec.dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            infinite = (F.abs(c) == F.lit(INFINITY)) if is_floating(spec.dtype) else F.lit(False)
            out["all_whole"] = F.bool_and(F.when(present, (c % 1 == 0) & ~infinite))
            out["fits_int"] = F.bool_and(F.when(present, (c >= INT_MIN) & (c <= INT_MAX)))
            if is_floating(spec.dtype):
                out["has_infinity"] = F.bool_or(present & infinite)
                out["largest"] = F.max(F.when(present & ~infinite, F.abs(c)))
        if spec.kind == "text":
            out["max_bytes"] = F.max(F.octet_length(c))
        return {f"_s{slot}_{k}": v for k, v in out.items()}

    def _column_profile(self, slot: int, spec: ColumnSpec, outputs: set[str]) -> Column:
        def stat(name: str, default: Column) -> Column:
            key = f"_s{slot}_{name}"
            return F.coalesce(F.col(key), default) if key in outputs else default

        integral = isinstance(spec.dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        if spec.kind == "number" and integral:
            # Integer columns are whole; 32-bit and narrower ones fit INT.
            wide = isinstance(spec.dtype, T.LongType)
            all_whole, fits_int = F.lit(True), F.lit(False) if wide and self.keep_wide else stat("fits_int", F.lit(True))
        elif spec.kind == "number":
            all_whole, fits_int = stat("all_whole", F.lit(True)), stat("fits_int", F.lit(True))
        else:
            all_whole, fits_int = F.lit(False), F.lit(False)
        max_bytes = F.col(f"_s{slot}_max_bytes") if spec.kind == "text" else F.lit(None).cast("int")
        sql_type = sql_type_for(spec.kind, all_whole, fits_int, self.text_width)
        return F.struct(
            F.lit(spec.position).alias("position"),
            F.lit(spec.name).alias("column_name"),
            F.lit(spec.source_type).alias("source_type"),
            F.lit(spec.kind).alias("kind"),
            stat("has_nulls", F.lit(False)).alias("has_nulls"),
            all_whole.alias("all_whole"),
            fits_int.alias("fits_int"),
            stat("has_infinity", F.lit(False)).alias("has_infinity"),
            max_bytes.alias("max_bytes"),
            stat("largest", F.lit(None)).cast("double").alias("largest"),
            sql_type.alias("sql_type"),
        ).alias(f"_c{slot}")

    def wide(self) -> DataFrame:
        """One row per group: the ``by`` columns, ``row_count``, ``definition`` and a
        struct ``_c<i>`` per profiled column that also carries its ``sql_type``."""
        stats: dict[str, Column] = {}
        for i, spec in enumerate(self.specs):
            stats.update(self._column_stats(i, spec))
        rows = self.df if self.where is None else self.df.where(self.where)
        agg = rows.groupBy(*self.by).agg(F.count(F.lit(1)).alias("row_count"), *[v.alias(k) for k, v in stats.items()])
        if self.where is not None and self.by:
            # The filter reaches the scan; groups that it empties come from their keys alone.
            keys = [f"_g{i}" for i in range(len(self.by))]
            same = [F.col(k).eqNullSafe(F.col(f"`{b}`")) for k, b in zip(keys, self.by)]
            agg = self.df.select(*self.by).distinct().toDF(*keys).join(agg, same, "left").drop(*self.by)
            agg = agg.withColumnsRenamed(dict(zip(keys, self.by))).withColumn("row_count", F.coalesce("row_count", F.lit(0)))
        outputs = set(stats)
        profiles = [self._column_profile(i, spec, outputs) for i, spec in enumerate(self.specs)]
        out = agg.select(*self.by, "row_count", *profiles)
        definition = F.concat_ws(
            ", ", *[F.concat(F.lit(spec.name + " "), F.col(f"_c{i}.sql_type")) for i, spec in enumerate(self.specs)]
        )
        return out.withColumn("definition", definition)

    def rows(self) -> DataFrame:
        """One row per group and profiled column."""
        wide = self.wide()
        return wide.select(*self.by, F.inline(F.array(*[F.col(f"_c{i}") for i in range(len(self.specs))])))

    def collect_types(self) -> list[dict]:
        """The profile of an ungrouped frame as plain values, for planning casts.

        Only column metadata reaches the driver: one aggregate row."""
        if self.by:
            raise ValueError("collect_types needs an ungrouped profile")
        row = self.wide().first()
        return [row[f"_c{i}"].asDict() for i in range(len(self.specs))] if row else []


def profile_columns(df: DataFrame) -> DataFrame:
    """position, column_name, source_type, has_nulls, all_whole for every column, in one scan."""
    return Profile(df).rows().select("position", "column_name", "source_type", "has_nulls", "all_whole")


def profile_has_nulls(df: DataFrame) -> DataFrame:
    """Per column: whether any value is missing."""
    return Profile(df).rows().select("column_name", "has_nulls")


def profile_whole_numbers(df: DataFrame) -> DataFrame:
    """Per column: whether every present value is a whole number."""
    return Profile(df).rows().select("column_name", "all_whole")


def infer_warehouse_types(df: DataFrame, text_width: int = DEFAULT_TEXT_WIDTH) -> DataFrame:
    """Per column: the inferred warehouse type."""
    return Profile(df, text_width=text_width).rows().select("column_name", "sql_type")


def table_definition(df: DataFrame, text_width: int = DEFAULT_TEXT_WIDTH) -> DataFrame:
    """One row: the ``name TYPE`` pairs of every column joined by ``, `` in column order."""
    return Profile(df, text_width=text_width, keep_wide=True).wide().select("definition")


def normalise_null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Text equal to one of ``tokens`` (by default ``NA`` and the empty string) becomes null."""
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if column_kind(f.dataType) == "text":
            c = F.when(~c.isin(*tokens), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes null."""
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if is_floating(f.dataType):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def _fail(column: str, reason: str) -> Column:
    return F.raise_error(F.lit(f"column {column}: {reason}"))


def conform_column(c: Column, name: str, dtype: T.DataType, sql_type: str, text_width: int) -> Column:
    """Convert one column to ``sql_type``, failing the job instead of truncating."""
    upper = sql_type.upper()
    if upper.startswith("VARCHAR"):
        return F.when(F.octet_length(c) > text_width, _fail(name, f"text longer than {text_width} bytes")).otherwise(c)
    if upper in ("INT", "BIGINT") or upper.startswith("DECIMAL"):
        v = F.when(~F.isnan(c), c) if is_floating(dtype) else c
        if is_floating(dtype):
            v = F.when(F.abs(v) == F.lit(INFINITY), _fail(name, "infinity has no warehouse value")).otherwise(v)
        if upper == "INT":
            guarded = F.when((v < INT_MIN) | (v > INT_MAX), _fail(name, "value out of INT range")).otherwise(v)
            return guarded.cast("int")
        if upper == "BIGINT":
            if is_floating(dtype):
                v = F.when((v < -BIGINT_END) | (v >= BIGINT_END), _fail(name, "value out of BIGINT range")).otherwise(v)
            return v.cast("bigint")
        guarded = F.when(F.abs(v) >= DECIMAL_LIMIT, _fail(name, f"value out of {DECIMAL_SQL} range")).otherwise(v)
        return guarded.cast(T.DecimalType(18, 4))
    return c


def conform(df: DataFrame, types: dict[str, str], text_width: int = DEFAULT_TEXT_WIDTH) -> DataFrame:
    """Cast every column to its warehouse type in one projection.

    NaN becomes null, decimals round half away from zero to four places, and text over
    the width, infinities and out-of-range numbers fail the job naming the column.
    """
    out = []
    for f in df.schema.fields:
        c = conform_column(quoted(f.name), f.name, f.dataType, types[f.name], text_width)
        out.append(c.alias(f.name))
    return df.select(*out)


def conform_to_schema(df: DataFrame, text_width: int = DEFAULT_TEXT_WIDTH) -> DataFrame:
    """Infer each column's warehouse type from the whole frame and convert to it."""
    types = {p["column_name"]: p["sql_type"] for p in Profile(df, text_width=text_width, keep_wide=True).collect_types()}
    return conform(df, types, text_width)


def spark_type_for(sql_type: str) -> str:
    """Spark DDL for a warehouse type. Timestamps carry no zone, so they stay
    ``TIMESTAMP_NTZ`` in Spark tables."""
    return "TIMESTAMP_NTZ" if sql_type.upper() == "TIMESTAMP" else sql_type


def spark_ddl(columns: Sequence[tuple[str, str]]) -> str:
    """Spark column DDL for (name, warehouse type) pairs."""
    return ", ".join(f"`{name}` {spark_type_for(t)}" for name, t in columns)


def type_fits(permanent: str, batch: str) -> bool:
    """Can values typed ``batch`` be appended to a column typed ``permanent`` without loss?"""
    return permanent == batch or (batch == "INT" and permanent in ("BIGINT", DECIMAL_SQL))


def type_fits_column(permanent: Column, batch: Column) -> Column:
    """``type_fits`` as a Column expression."""
    return (permanent == batch) | ((batch == F.lit("INT")) & permanent.isin("BIGINT", DECIMAL_SQL))

"""Fixed record layouts of the four inputs and binding of columns to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("maturity", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("ul_id", T.LongType()),
    T.StructField("ul_type", T.StringType()),
    T.StructField("elements", T.StringType()),
])

DEALS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("valeur", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("amount", T.StringType()),
    T.StructField("product_id", T.LongType()),
])

TRADES = T.StructType([
    T.StructField("tradeid", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("productid", T.LongType()),
])

# The composition edge record. The delivered column ``sharetype`` is bound to
# ``share_type``; ``seq`` gives file order and decides which edge declares a
# node's type first.
COMPOSITION = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("underlying", T.StringType()),
    T.StructField("share", T.StringType()),
    T.StructField("share_type", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])
COMPOSITION_SOURCE_NAMES = {"share_type": "sharetype"}
COMPOSITION_REQUIRED = ("underlying", "share", "share_type", "weight")

# Products may arrive without the underlying columns; they come as a pair.
UNDERLYING_GROUP = {"ul_id": T.LongType(), "ul_type": T.StringType()}


PRODUCT_NODES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("node", T.StringType()),
])


class SchemaBindingError(ValueError):
    """A required column is missing from the input."""


def bind_schema(df: DataFrame, schema: T.StructType,
                source_names: Mapping[str, str] | None = None,
                required: tuple[str, ...] | None = None) -> DataFrame:
    """Select ``schema``'s fields from ``df`` by name, ignoring case, and cast.

    ``source_names`` maps a field to the input column that supplies it
    (``share_type`` <- ``sharetype``). A field listed in ``required`` (all
    fields when ``None``) must be present; an optional field that is absent
    comes out as a typed null.
    """
    source_names = dict(source_names or {})
    by_lower = {c.lower(): c for c in df.columns}
    needed = set(schema.fieldNames() if required is None else required)
    picked = []
    for field in schema.fields:
        wanted = source_names.get(field.name, field.name)
        found = by_lower.get(wanted.lower()) or by_lower.get(field.name.lower())
        if found is None:
            if field.name in needed:
                raise SchemaBindingError(
                    f"column {wanted!r} is missing; input has {df.columns}")
            picked.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            picked.append(F.col(f"`{found}`").cast(field.dataType).alias(field.name))
    return df.select(*picked)


def conform_optional_columns(df: DataFrame,
                             group: Mapping[str, T.DataType] = UNDERLYING_GROUP) -> DataFrame:
    """Make an optional group of columns all-or-nothing.

    If every column of ``group`` is present the input is returned unchanged.
    Otherwise the present ones are dropped and the whole group is appended
    as typed nulls, so that downstream joins never see half a group.
    """
    present = [c for c in group if c in df.columns]
    if len(present) == len(group):
        return df
    return df.drop(*present).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in group.items()})


def bind_composition(df: DataFrame) -> DataFrame:
    """Bind delivered composition columns to the edge record.

    ``underlying``, ``share``, ``sharetype`` and ``weight`` are required.
    Without a ``seq`` column, file order is taken from the row position.
    """
    bound = bind_schema(df, COMPOSITION, COMPOSITION_SOURCE_NAMES,
                        required=COMPOSITION_REQUIRED)
    if "seq" not in {c.lower() for c in df.columns}:
        bound = bound.withColumn("seq", F.monotonically_increasing_id())
    return bound

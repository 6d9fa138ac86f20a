"""Explicit input schemas. No reader relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns counting the compliments a user has received, in the same order as the profile export.
COMPLIMENTS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)


def _schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RATING_ROWS = _schema(
    line_no=LongType(),
    user_id=StringType(),
    business_id=StringType(),
    stars=StringType(),
)

RATING_EVENTS = _schema(
    event_id=LongType(),
    user_id=StringType(),
    business_id=StringType(),
    stars=StringType(),
    rated_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

USER_PROFILES = _schema(
    user_id=StringType(),
    average_stars=DoubleType(),
    review_count=LongType(),
    fans=LongType(),
    friends=StringType(),
    member_since=StringType(),
    useful=LongType(),
    funny=LongType(),
    cool=LongType(),
    **dict.fromkeys(COMPLIMENTS, LongType()),
)

BUSINESS_PROFILES = _schema(
    business_id=StringType(),
    stars=DoubleType(),
    review_count=LongType(),
    state=StringType(),
    categories=StringType(),
    city=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    hours=MapType(StringType(), StringType()),
)

UPLOADED_LINES = _schema(
    line_no=LongType(), file_name=StringType(), raw_line=StringType()
)

EXPORTED_LINES = _schema(line_no=LongType(), raw_line=StringType())

# A tree's first node is its root. Leaf nodes have no feature; split nodes hold the indices of their children.
TREE_NODE = _schema(
    feature=StringType(),
    threshold=DoubleType(),
    yes_node=IntegerType(),
    no_node=IntegerType(),
    missing_node=IntegerType(),
    value=DoubleType(),
)

MODEL_TREES = _schema(tree_no=LongType(), nodes=ArrayType(TREE_NODE))


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    return [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]

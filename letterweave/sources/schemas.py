"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """A required column is missing or has the wrong type, or the column mapping is invalid."""


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPLES = schema_of(s=TEXT, p=TEXT, o=TEXT, o_kind=TEXT, datatype=TEXT, lang=TEXT)

# ``source`` and ``target`` are a letter's sender and recipient; its archive is ``datasource``.
EDGES = schema_of(
    evt=TEXT,
    date=TEXT,
    datasource=TEXT,
    fonds=TEXT,
    year=TEXT,
    source=TEXT,
    target=TEXT,
    sending_place=TEXT,
    target_place=TEXT,
    language=TEXT,
)
EDGE_COLUMNS = tuple(EDGES.names)
REQUIRED_EDGE_COLUMNS = ("evt", "source", "target", "datasource")

# ``sources`` lists the archives in which the actor appears.
NODES = schema_of(
    person=TEXT,
    label=TEXT,
    type=TEXT,
    birthyear=INTEGER,
    deathyear=INTEGER,
    birthplace=TEXT,
    deathplace=TEXT,
    occupations=TEXT,
    out_degree=INTEGER,
    in_degree=INTEGER,
    num_correspondences=INTEGER,
    floruit=TEXT,
    gender=TEXT,
    sources=TEXT,
    links=TEXT,
)
REQUIRED_NODE_COLUMNS = ("person", "sources")
BIOGRAPHY_COLUMNS = tuple(NODES.names[: NODES.names.index("out_degree")])
ATTRIBUTE_COLUMNS = ("person", *NODES.names[len(BIOGRAPHY_COLUMNS) :])

FEED = StructType([*schema_of(feed_id=INTEGER, fetched_at=TIMESTAMP), *EDGES])
FETCHED_EDGES = StructType([*EDGES, *schema_of(fetched_at=TIMESTAMP)])
RESPONSES = schema_of(
    doc_id=INTEGER, request=TEXT, source_iri=TEXT, fetched_at=TIMESTAMP, body=TEXT
)
ACTOR_LISTS = schema_of(list_name=TEXT, person=TEXT)
VERDICTS = schema_of(
    review_id=INTEGER, evt_a=TEXT, evt_b=TEXT, same_letter=BooleanType()
)
LABELS = schema_of(datasource=TEXT, short_label=TEXT)


def check_columns(
    stored_types: Mapping[str, DataType],
    schema: StructType,
    required_columns: Collection[str],
    roles: Mapping[str, str],
) -> None:
    """Raise ``SchemaError`` unless the required columns are present with their declared types.

    ``roles`` maps the canonical names in ``schema`` to stored column names.
    """
    errors = [
        f"{role} is none of the roles" for role in roles if role not in schema.names
    ]
    seen_columns = set()
    for field in schema:
        name = roles.get(field.name, field.name)
        if name in seen_columns:
            errors.append(f"column {name} has two roles")
        seen_columns.add(name)
        if name not in stored_types:
            if field.name in required_columns or field.name in roles:
                errors.append(f"column {name} is missing")
        elif field.name in required_columns and stored_types[name] != field.dataType:
            actual = stored_types[name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))

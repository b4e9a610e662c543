"""Fixed schemas of the property-graph tables.

The vertex table is one sparse table for every kind of vertex, told apart by
``type``; the edge table holds directed edges with a label and an optional
distance. Both are the shapes the loader produces and every query consumes.
"""

from pyspark.sql import types as T

# Vertex columns in schema order: name and Spark type.
VERTEX_COLUMNS = [
    ("id", T.LongType()),
    ("type", T.StringType()),
    ("code", T.StringType()),
    ("icao", T.StringType()),
    ("desc", T.StringType()),
    ("region", T.StringType()),
    ("runways", T.IntegerType()),
    ("longest", T.IntegerType()),
    ("elev", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("author", T.StringType()),
    ("date", T.StringType()),
]

# Edge columns in schema order.
EDGE_COLUMNS = [
    ("src", T.LongType()),
    ("dst", T.LongType()),
    ("label", T.StringType()),
    ("dist", T.IntegerType()),
]

VERTEX_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in VERTEX_COLUMNS])
EDGE_SCHEMA = T.StructType(
    [T.StructField(n, t, n == "dist") for n, t in EDGE_COLUMNS]
)

# Vertex kinds the loader keeps; any other ``type`` value is dropped.
KINDS = ("airport", "country", "continent")

# Columns every vertex kind keeps.
COMMON_COLUMNS = ("id", "type", "code", "desc")

# Columns only airports keep; countries and continents have them NULL.
AIRPORT_COLUMNS = (
    "icao", "region", "runways", "longest", "elev", "country", "city", "lat", "lon",
)

# Columns the loader never fills, whatever the input says.
UNUSED_COLUMNS = ("author", "date")

# The edge label that carries a distance.
ROUTE = "route"

# Declared GraphML property types and the Spark type each decodes to.
GRAPHML_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
}

# Typed vertex table loaded from GraphML documents: the vertex schema keyed by document.
DOC_VERTEX_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType(), True)] + list(VERTEX_SCHEMA.fields))
DOC_EDGE_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in EDGE_COLUMNS]
)

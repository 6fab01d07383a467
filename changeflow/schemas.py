"""Schemas shared by the sources, operators and jobs.

The source table is a music-play table keyed by ``id``; its change log has the
columns of a Kafka topic; the results collection holds documents of three
shapes. Everything here is a plain Spark ``StructType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default topic layout of the captured table: prefix.schema.table.
TOPIC_PREFIX = "musicdb-server"
MUSIC_TOPIC = "musicdb-server.public.music"

# Columns of the source table, in DDL order. ``id`` is the key.
KEY = "id"
ROW_FIELDS = ("id", "usuario", "nome", "artista", "duracao", "genero")
VALUE_FIELDS = ("usuario", "nome", "artista", "duracao", "genero")
INT_FIELDS = ("id", "duracao")

# The row as the stream reader declares it: every field nullable, 32-bit ints.
ROW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("usuario", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("artista", T.StringType()),
        T.StructField("duracao", T.IntegerType()),
        T.StructField("genero", T.StringType()),
    ]
)

# The row as the table stores it (exports carry a 64-bit id).
TABLE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + list(ROW_SCHEMA.fields[1:])
)

# The reader's envelope: only payload.after is declared.
READER_SCHEMA = T.StructType(
    [T.StructField("payload", T.StructType([T.StructField("after", ROW_SCHEMA)]))]
)

# Columns of a topic as Spark's Kafka source delivers them.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# The typed form of one result document; ``query`` and ``epoch`` tag the writer.
COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("genero", T.StringType()),
        T.StructField("usuario", T.StringType()),
        T.StructField("artista", T.StringType()),
        T.StructField("plays", T.LongType()),
        T.StructField("total_duration", T.LongType()),
    ]
)

# The largest value of a 32-bit SERIAL / INT column.
INT_MAX = 2147483647
INT_MIN = -2147483648
# VARCHAR(255) limit of the text columns, in characters.
MAX_CHARS = 255

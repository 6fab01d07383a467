"""A nine-message change log in three batches, and the per-batch results it must give.

All rows are made up for the tests: three users, a few tracks and artists,
one update, one delete and its tombstone.
"""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timezone

from changeflow.schemas import LOG_SCHEMA, MUSIC_TOPIC

# (offset, batch, op, key id, usuario, nome, artista, duracao, genero); op None = tombstone
GOLDEN = [
    (0, 0, "r", 1, "ana", "Aurora", "Banda Azul", 200, "rock"),
    (1, 0, "r", 2, "bruno", "Maré", "Trio Céu", 180, "samba"),
    (2, 0, "c", 3, "ana", "Vento", "Banda Azul", 240, "rock"),
    (3, 1, "c", 4, "carla", "Noite", "Duo Luz", None, "jazz"),
    (4, 1, "c", 5, "bruno", "Chuva", "Trio Céu", 120, "Rock"),
    (5, 1, "c", 6, "ana", "Sol", "Banda Azul", None, None),
    (6, 2, "u", 2, "bruno", "Maré", "Trio Céu", 210, "jazz"),
    (7, 2, "d", 3, None, None, None, None, None),
    (8, 2, None, 3, None, None, None, None, None),
]

GENRE_UPDATES = {
    0: {"rock": 2, "samba": 1},
    1: {"jazz": 1, "Rock": 1, None: 1},
    2: {"jazz": 2, None: 3},
}
USER_UPDATES = {
    0: {"ana": 440, "bruno": 180},
    1: {"ana": 440, "bruno": 300, "carla": None},
    2: {"bruno": 510, None: None},
}
ARTIST_COMPLETE = {
    0: [("Banda Azul", 2), ("Trio Céu", 1)],
    1: [("Banda Azul", 3), ("Trio Céu", 2), ("Duo Luz", 1)],
    2: [("Banda Azul", 3), ("Trio Céu", 3), (None, 2), ("Duo Luz", 1)],
}


def _value(op, kid, row):
    if op is None:
        return None
    after = None
    if op != "d":
        after = dict(zip(("id", "usuario", "nome", "artista", "duracao", "genero"), (kid, *row)))
    before = {"id": kid} if op == "d" else None
    return json.dumps({"schema": {}, "payload": {"before": before, "after": after, "op": op}}).encode()


def write_golden_log(spark, folder: str, batches=(0, 1, 2)) -> str:
    """Writes the log as one Parquet file per batch, oldest first."""
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    for batch in batches:
        rows = [
            (
                json.dumps({"schema": {}, "payload": {"id": kid}}).encode(),
                _value(op, kid, row),
                MUSIC_TOPIC,
                0,
                off,
                base,
                0,
            )
            for off, b, op, kid, *row in GOLDEN
            if b == batch
        ]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch={batch}"))
        time.sleep(1.1)  # distinct modification times order the files
    return folder

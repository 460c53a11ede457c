"""Objects of text lines, each a single file at exactly its key.

Spark's file sinks name their files themselves. Where others expect an object at a known
key, this data source writes it: rows of one key go to one task in order, which streams
them into a hidden file and moves that to the key once it is whole.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMAT = "keyed_text_objects"


@functools.lru_cache(maxsize=1)
def _data_source():
    # Defined inside the factory so the classes ship to Python workers by value, without
    # the package on their path.
    import itertools
    import posixpath
    import uuid
    from urllib.parse import urlparse

    from pyarrow import fs
    from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

    class ObjectWriter(DataSourceWriter):
        def __init__(self, root: str) -> None:
            self.root = root

        def write(self, iterator):
            # Spark writes local paths as file:/a/b, which is no proper URI.
            local = urlparse(self.root).scheme in ("", "file")
            store, root = (fs.LocalFileSystem(), urlparse(self.root).path) if local else fs.FileSystem.from_uri(self.root)
            for key, rows in itertools.groupby(iterator, key=lambda row: row[0]):
                # A key can't lead out of the folder.
                path = posixpath.join(root, *(part.replace("..", "%2E%2E") if set(part) == {"."} else part for part in key.split("/") if part))
                folder, name = posixpath.split(path)
                store.create_dir(folder, recursive=True)
                part = posixpath.join(folder, f".{uuid.uuid4().hex}.part")
                with store.open_output_stream(part, compression=None) as out:
                    between = b""
                    for _, line in rows:
                        if line is not None:
                            out.write(between + line.encode())
                            between = b"\n"
                store.move(part, path)
            return WriterCommitMessage()

    class Objects(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return ObjectWriter(self.options["path"])

    return Objects


def write_objects(lines: DataFrame, root: str, order: list[str]) -> None:
    """Write rows ``(key, text, ...)`` as one object per key under ``root``.

    An object holds its texts in ``order``, with a line break between them; null texts
    are left out, so a key with no other is an empty object. Keys are paths with ``/``.
    ``root`` is a folder that all workers share or a URI that pyarrow can write to. An
    object appears only when it is whole, and objects already there are replaced, so
    failed and repeated runs are safe.
    """
    lines.sparkSession.dataSource.register(_data_source())
    rows = lines.repartition("key").sortWithinPartitions("key", *order).select("key", F.col("text"))
    rows.write.format(FORMAT).mode("append").option("path", root).save()

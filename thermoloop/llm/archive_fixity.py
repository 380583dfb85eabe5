r"""Fixity audit of web archives: which records differ between two replicas.

Each replica gets a Merkle tree for each archive file. Its leaves are the
SHA-256 digests of WARC records; a node of the lowest level covers the records
that begin in one range of bytes, and each node above covers ``FANOUT``
neighbouring nodes. Only the roots are compared at first. Below roots that
differ, the audit follows the nodes that differ, level by level, so an intact
archive costs one comparison. A lost record shifts all that follow it, so below
the nodes that differ records are matched by what they hold and not by where
they begin; only what is left without a match, or out of order, is damage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoloop.llm.common import materialise

RANGE = 1 << 20  # bytes whose records share a node of the lowest level
FANOUT = 64
LEVELS = 4  # the root covers RANGE * FANOUT ** (LEVELS - 1) bytes, 256 GiB; records beyond get further roots
RECORDS = "archive string, position long, record_id string, record binary"


def page_records(pages: DataFrame, pages_per_archive: int = 1024) -> DataFrame:
    """WARC resource records of ``pages`` (``page_id``, ``url``, ``html``), in archives of neighbouring pages.

    Null urls and pages count as empty. Pages without ``page_id`` are spread
    over archives by their content.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    place = F.coalesce(F.col("page_id"), -1 - F.pmod(F.xxhash64("url", "html"), F.lit(1 << 40)))
    record_id = F.concat(F.lit("urn:page:"), place.cast("string"))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    archive = F.concat(F.lit("pages-"), F.floor(place / pages_per_archive).cast("string"), F.lit(".warc"))
    return pages.select(archive.alias("archive"), place.alias("position"), record_id.alias("record_id"), F.concat(head, html, F.lit("\r\n\r\n")).cast("binary").alias("record"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the uncompressed WARC files at ``path``, one row each, whole with headers and closing newlines.

    A record reaches as far as its Content-Length says. What follows damage
    that hides the next record is one row without ``record_id``.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                rows, at = [], 0
                while at < len(content):
                    end = content.find(b"\r\n\r\n", at)
                    size = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", content[at:end]) if end > 0 else None
                    until = end + 8 + int(size[1]) if size and content.startswith(b"WARC/", at) else len(content)
                    found = re.search(rb"(?i)\r\nwarc-record-id:[ \t]*<([^>]*)>", content[at:end]) if size else None
                    rows.append((name, at, found[1].decode("utf-8", "replace") if found else None, content[at:until]))
                    at = until
                yield pd.DataFrame(rows, columns=["archive", "position", "record_id", "record"])

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content").mapInPandas(records, RECORDS)


def digests(records: DataFrame) -> DataFrame:
    """``archive``, ``record_id``, ``offset``, ``length`` and ``digest`` of every record; contents are not moved.

    Names of archives get a leading ``=``, so that the archive without a name is an empty string and joins like any other.
    """
    archive, record = F.coalesce(F.concat(F.lit("="), "archive"), F.lit("")).alias("archive"), F.coalesce("record", F.lit(b""))
    hashed = records.select(archive, "position", "record_id", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("position", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("archive", "record_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest")


def tree(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of all levels, lowest first: ``archive``, ``node`` and ``hash``."""
    entry = F.struct("offset", "length", "digest")
    node = F.floor(F.col("offset") / RANGE).alias("node")
    joined = F.array_join(F.transform("parts", lambda x: F.concat_ws(":", x["offset"], x["length"], x["digest"])), "\n")
    lowest = leaves.groupBy("archive", node).agg(F.sort_array(F.collect_list(entry)).alias("parts")).select("archive", "node", F.sha2(joined, 256).alias("hash"))
    levels = [materialise(lowest, "merkle")]
    for _ in range(LEVELS - 1):
        parts = F.sort_array(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform("parts", lambda x: F.concat_ws(":", x["node"], x["hash"])), "\n")
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / FANOUT).alias("up")).agg(parts.alias("parts")).select("archive", F.col("up").alias("node"), F.sha2(joined, 256).alias("hash")))
    return levels


def differing(first: DataFrame, second: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of either side whose ``value`` is missing or different on the other."""
    a, b = first.withColumnRenamed(value, "_first"), second.withColumnRenamed(value, "_second")
    return a.join(b, keys, "full").where(~F.col("_first").eqNullSafe(F.col("_second")))


def numbered(leaves: DataFrame, key: str) -> DataFrame:
    """Number the records of an archive that share ``key``, in their order."""
    return leaves.withColumn("nth", F.row_number().over(Window.partitionBy("archive", key).orderBy("offset", "digest")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given as ``archive``, ``position``, ``record_id`` and ``record``.

    Returns ``archive``, ``offset``, ``record_id`` and ``damage``: ``changed``
    (the same ``record_id`` with other content), ``missing`` (from the
    replica), ``extra``, or ``moved`` for an intact record that no longer follows
    the same intact record. Offsets are those of the original, for extra records
    those of the replica. Repeated records count one by one. Records without
    an archive are audited as one archive; a null ``record`` is an empty one,
    and records without ``record_id`` are compared by their offset. Other columns are
    ignored; equal replicas give an empty result.
    """
    leaves = [materialise(digests(x), "digests") for x in (original, replica)]
    trees = [tree(x) for x in leaves]
    found = materialise(differing(trees[0][-1], trees[1][-1], ["archive", "node"], "hash").select("archive", "node"), "differing")
    for level in range(LEVELS - 2, -1, -1):
        above = found.withColumnRenamed("node", "_up")
        below = [t[level].withColumn("_up", F.floor(F.col("node") / FANOUT)).join(above, ["archive", "_up"], "left_semi").drop("_up") for t in trees]
        found = materialise(differing(*below, ["archive", "node"], "hash").select("archive", "node"), "differing")
    suspects = [x.withColumn("node", F.floor(F.col("offset") / RANGE)).join(found, ["archive", "node"], "left_semi") for x in leaves]

    columns = ["record_id", "offset"]
    sides = [numbered(x, "digest").select("archive", "digest", "nth", F.struct(*columns, "digest").alias(side)) for x, side in zip(suspects, "ab")]
    matched = materialise(sides[0].join(sides[1], ["archive", "digest", "nth"], "full"), "matched")
    follows = [F.lag(F.struct("digest", "nth")).over(Window.partitionBy("archive").orderBy(f"{side}.offset", "digest", "nth")) for side in "ab"]
    intact = matched.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    moved = intact.withColumns({"_a": follows[0], "_b": follows[1]}).where(~F.col("_a").eqNullSafe(F.col("_b"))).select("archive", "a.offset", "a.record_id", F.lit("moved").alias("damage"))

    key = F.coalesce(F.concat(F.lit("="), "record_id"), F.col("offset").cast("string"))
    lost, new = (numbered(matched.where(F.isnull(other)).select("archive", f"{side}.*").withColumn("key", key), "key").select("archive", "key", "nth", F.struct(*columns).alias(side)) for side, other in ("ab", "ba"))
    damage = F.when(F.isnull("b"), "missing").when(F.isnull("a"), "extra").otherwise("changed").alias("damage")
    at = F.coalesce("a", "b")
    unmatched = lost.join(new, ["archive", "key", "nth"], "full").select("archive", at["offset"].alias("offset"), at["record_id"].alias("record_id"), damage)
    return unmatched.unionByName(moved).withColumn("archive", F.when(F.col("archive") != "", F.expr("substring(archive, 2)")))

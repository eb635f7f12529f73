"""Shards of bounded size by extendible hashing, with DataFrame functions only.

Every row has a 64-bit address whose leading bits are the hash of its doc_id. A shard is a bit prefix
of addresses. The directory is indexed by the first bits of the address; several entries may lead to
one shard. Only shards over the byte limit split, on one more bit each time, so a skewed key space
gets long prefixes where rows crowd and short ones elsewhere.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.llm.storage import stored

_MOST_BITS = 62


def _bucket(bits: Column | int) -> Column:
    """The first `bits` bits of the address; none for 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits > 0, F.call_function("shiftrightunsigned", F.col("_address"), (64 - bits).cast("int"))).otherwise(0)


def assign_shards(docs: DataFrame, byte_limit: int = 64 << 20) -> DataFrame:
    """Add shard ("s" and the bits of its prefix) and n_bytes (of the text) to each row of `docs`.

    `docs` needs doc_id and text and should come straight from files or a checkpoint. Columns that are
    already named shard or n_bytes are replaced. The texts of a shard take `byte_limit` bytes at most; a single
    longer text has a shard of its own. Rows of one doc_id stay together unless they alone exceed the
    limit: the address's last 32 bits come from the row's position, so even one doc_id repeated in a
    third of all rows splits. Null and empty texts count as no bytes, null doc_ids as one doc_id. An
    empty table stays empty.
    """
    columns = docs.columns
    address = F.xxhash64("doc_id").bitwiseAND(F.lit(-1 << 32)).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    )
    docs = docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "_address": address})
    rows = docs.select("_address", "n_bytes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits, known = min(_MOST_BITS, max(0, math.ceil(math.log2(max(1, total / byte_limit)))) + 2), 0
    depth = F.lit(None).cast("int")
    while True:
        directory = stored(_directory(rows, known, bits, byte_limit), "shard-directory")
        entry = f"_depth{bits}"
        directory = directory.select(F.col("bucket").alias("_bucket"), F.col("depth").alias(entry))
        docs = docs.withColumn("_bucket", _bucket(bits)).join(directory, "_bucket", "left").drop("_bucket")
        depth = F.coalesce(depth, entry)
        over = rows.withColumn("_bucket", _bucket(bits)).join(directory, "_bucket", "left_anti").drop("_bucket")
        if bits == _MOST_BITS or over.isEmpty():
            break
        rows, known, bits = over, bits + 1, min(_MOST_BITS, bits + 8)
    depth = F.coalesce(depth, F.lit(_MOST_BITS))
    name = F.when(depth > 0, F.lpad(F.bin(_bucket(depth)), depth, F.lit("0"))).otherwise("")
    return docs.withColumn("shard", F.concat(F.lit("s"), name)).select(
        *[c for c in columns if c not in ("shard", "n_bytes")], "n_bytes", "shard"
    )


def _directory(rows: DataFrame, known: int, bits: int, byte_limit: int) -> DataFrame:
    """bucket (of `bits` bits) and the depth at which the shard it leads to fits, from `known` bits on."""
    cells = rows.groupBy(_bucket(bits).alias("bucket")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(bits))))
    depths = depths.withColumn("prefix", F.call_function("shiftrightunsigned", F.col("bucket"), F.lit(bits) - F.col("depth")))
    fits = (
        depths.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("bytes"), F.sum("n").alias("rows"))
        .where((F.col("bytes") <= byte_limit) | (F.col("rows") == 1)).select("depth", "prefix")
    )
    return depths.join(fits, ["depth", "prefix"]).groupBy("bucket").agg(F.min("depth").alias("depth"))


def write_shards(docs: DataFrame, path: str, byte_limit: int = 64 << 20) -> None:
    """Write `docs` as Parquet with one folder and one file for each shard."""
    assign_shards(docs, byte_limit).repartition("shard").write.partitionBy("shard").parquet(path)

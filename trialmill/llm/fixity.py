"""Audit the fixity of replicated WARC archives with Merkle trees.

From the leaves up, a replica's tree consists of records, three levels of increasingly wide offset
ranges, files, hash buckets of files (`SHELF_LEVEL`) and the root. Each digest covers the ordered
positions and digests of its children, so matching roots prove two replicas identical. Otherwise
only the children of mismatched nodes are compared, level by level, down to the records. A tree can
be persisted when the archives are created and compared with later trees, so an audit transfers
only digests, never archives.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    lit,
    lower,
    sha2,
    sort_array,
    unhex,
    when,
)

from trialmill.llm.warc import RecordExtent, split_records
from trialmill.sources import files
from trialmill.sources.scratch import (
    materialize,
    materialize_steps,
    create_scratch_folder,
)

# Records are assigned to 64 KB, 2 MB and 64 MB ranges by their start offset.
_RANGE_BITS = (16, 21, 26)
_N_FILE_BUCKETS = 4_096
RECORD_LEVEL = 0
FILE_LEVEL, SHELF_LEVEL, ROOT_LEVEL = range(len(_RANGE_BITS) + 1, len(_RANGE_BITS) + 4)

_NODE_FIELDS = {
    "node": ("string", pa.string()),
    "parent": ("string", pa.string()),
    "digest": ("binary", pa.binary()),
    "level": ("int", pa.int32()),
    "file": ("string", pa.string()),
    "offset": ("long", pa.int64()),
    "length": ("long", pa.int64()),
    "is_sound": ("boolean", pa.bool_()),
    "record_id": ("string", pa.string()),
    "url": ("string", pa.string()),
}
_NODE_SCHEMA = ", ".join(
    f"`{name}` {sql_type}" for name, (sql_type, _) in _NODE_FIELDS.items()
)


def build_tree(archives: DataFrame, folder: str) -> DataFrame:
    """Build a Merkle tree from `file` and `content` rows and write it, partitioned by level.

    `folder` must not exist yet. A null name or content is treated as empty, and an empty file
    becomes one zero-length record. Duplicate rows count once, and other columns are ignored. A
    replica with no files still has a root.
    """
    spark = archives.sparkSession
    schema = pa.schema(
        {name: arrow_type for name, (_, arrow_type) in _NODE_FIELDS.items()}
    )

    def hash_archives(batches):
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"]):
                nodes = _build_file_nodes(name.as_py() or "", content.as_py() or b"")
                yield pa.RecordBatch.from_pylist(list(nodes), schema)

    contents = archives.select("file", "content").toDF("file", "content")
    contents.mapInArrow(hash_archives, _NODE_SCHEMA).write.partitionBy("level").parquet(
        folder
    )
    buckets = _build_parent_level(
        read_tree(spark, folder).filter(col("level") == FILE_LEVEL), SHELF_LEVEL
    )
    root = buckets.agg(
        _combine_child_digests(), lit("").alias("node"), lit(ROOT_LEVEL).alias("level")
    )
    upper_levels = buckets.unionByName(root, allowMissingColumns=True)
    upper_levels.write.partitionBy("level").parquet(folder, mode="append")
    return read_tree(spark, folder)


def read_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nodes written by `build_tree`."""
    files.require(spark, folder, "fixity tree")
    return spark.read.schema(_NODE_SCHEMA).parquet(folder)


def root_digest(tree: DataFrame) -> str:
    """Return the root's SHA-256 hex digest, which covers every byte and file name in the replica."""
    root = tree.filter(col("level") == ROOT_LEVEL).first()
    if root is None:
        raise ValueError("the fixity tree has no root; it was not finished")
    return root["digest"].hex()


def find_mismatched_nodes(
    primary: DataFrame, replica: DataFrame, level: int
) -> DataFrame:
    """Traverse down to `level` and return its mismatched nodes, each tagged with its `replica`."""
    all_nodes = primary.withColumn("replica", lit("primary")).unionByName(
        replica.withColumn("replica", lit("replica"))
    )
    if root_digest(primary) == root_digest(replica):
        return all_nodes.limit(0)
    mismatches = all_nodes.filter(col("level") == ROOT_LEVEL)
    for child_level in range(ROOT_LEVEL - 1, level - 1, -1):
        parents = mismatches.select(col("node").alias("parent"))
        children = all_nodes.filter(col("level") == child_level).join(
            parents, "parent", "semi"
        )
        compared = children.withColumn("agrees", _is_in_both_replicas("node", "digest"))
        mismatches = materialize(
            compared.filter(~col("agrees")).drop("agrees"), "mismatches"
        )
    return mismatches


def compare_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return records and corrupt byte ranges with no match at the same position in the other tree.

    Rows have `replica` (`primary` or `replica`), `file`, `offset`, `length`, `record_id`, `url`,
    `sha256` and one `finding`:

    - `damaged`: the bytes are not a valid record;
    - `moved`: the other side has the same bytes at a different offset in the file;
    - `altered`: the other side has a valid but different record with the same ID;
    - `only_here`: the record is missing from the other side and can be restored from this copy.
    """
    records = find_mismatched_nodes(primary, replica, RECORD_LEVEL).distinct()
    finding = (
        when(~col("is_sound"), "damaged")
        .when(_is_in_both_replicas("file", "digest"), "moved")
        .when(
            col("record_id").isNotNull() & _is_in_both_replicas("file", "record_id"),
            "altered",
        )
        .otherwise("only_here")
    )
    location_cols = "replica", "file", "offset", "length"
    sha256 = lower(F.hex("digest")).alias("sha256")
    return records.select(
        *location_cols, finding.alias("finding"), "record_id", "url", sha256
    )


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Run `build_tree` on both sets of archives, then `compare_trees`. Empty if they are equal."""
    spark = primary.sparkSession

    def build_and_compare() -> DataFrame:
        folder = create_scratch_folder(spark, "trees")
        return compare_trees(
            build_tree(primary, files.join(folder, "primary")),
            build_tree(replica, files.join(folder, "replica")),
        )

    return materialize_steps(spark, "fixity", build_and_compare)


def _build_file_nodes(name: str, content: bytes) -> Iterator[dict]:
    """Yield the tree nodes for one archive, from the record level up to the file level."""
    nodes = [
        _build_leaf_node(content, extent)
        for extent in [*split_records(content)] or [RecordExtent(0, 0, {})]
    ]
    for level, bits in enumerate([*_RANGE_BITS, 63]):
        parents = []
        for start, children in groupby(
            nodes, lambda node: node["offset"] >> bits << bits
        ):
            digest = hashlib.sha256(b"\1")
            for child in children:
                digest.update(child["offset"].to_bytes(8, "big") + child["digest"])
                node_ids = {
                    "node": f"{name}@{child['offset']}",
                    "parent": f"{name}@{start}",
                }
                yield {**child, **node_ids, "level": level, "file": name}
            parents.append({"offset": start, "digest": digest.digest()})
        nodes = parents
    bucket = (
        int.from_bytes(hashlib.sha256(name.encode()).digest()[:4], "big")
        % _N_FILE_BUCKETS
    )
    yield {
        **nodes[0],
        "node": f"{name}@0",
        "parent": str(bucket),
        "level": FILE_LEVEL,
        "file": name,
    }


def _build_leaf_node(content: bytes, extent: RecordExtent) -> dict:
    def get_header(name: bytes) -> str | None:
        return (extent.fields or {}).get(name, b"").decode(errors="replace") or None

    return {
        "offset": extent.offset,
        "length": extent.length,
        "digest": hashlib.sha256(
            content[extent.offset : extent.offset + extent.length]
        ).digest(),
        "is_sound": extent.fields is not None,
        "record_id": get_header(b"warc-record-id"),
        "url": get_header(b"warc-target-uri"),
    }


def _combine_child_digests() -> Column:
    children = sort_array(collect_set(concat(sha2("node", 256), F.hex("digest"))))
    return unhex(sha2(array_join(children, ""), 256)).alias("digest")


def _build_parent_level(children: DataFrame, level: int) -> DataFrame:
    parents = (
        children.groupBy("parent")
        .agg(_combine_child_digests())
        .withColumnRenamed("parent", "node")
    )
    return parents.withColumns({"parent": lit(""), "level": lit(level)})


def _is_in_both_replicas(*columns: str) -> Column:
    window = Window.partitionBy(*columns)
    return F.min("replica").over(window) != F.max("replica").over(window)

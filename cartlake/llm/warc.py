"""Fixity audit of replicated WARC archives using Merkle trees.

Records are hashed at read time, so only digests are shuffled. A leaf covers a fixed range of byte offsets and hashes
the records that start in that range, in order. Each parent hashes its children in order, up to one root per archive.
Fixed ranges keep the trees of all replicas aligned, so an audit only traverses the branches that differ.

A root covers every stored byte of its file, including bytes outside any record. To do so, a tree stores file-level
entries at negative offsets: the file size at -1 and, for compressed files, the raw chunk at offset n at -2 - n.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    first,
    least,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    to_json,
    unhex,
    url_decode,
    when,
)

from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.sequences import add_lead_columns
from cartlake.plans.shapes import broadcast_if_small, union_all
from cartlake.sources.filesystem import Folder

RECORD_START = "WARC/1."

_NODE_KEY = ["archive", "node"]
_FILE_KEY = ["replica", "archive"]
_FINDING_COLUMNS = ["archive", "status", "offset", "length", "record_id", "target_uri"]

# In a real record, RECORD_START is followed by the minor version and a header field.
_HEADER_START_PATTERN = r"\A\d\r\n[\w-]+:"
# File extensions that Spark decompresses, and hidden paths that it skips entirely.
_COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)"
# Magic bytes that start a gzip member. They also occur by chance about every 64 KB in any compressed data.
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees of replicated archives: the records, plus one DataFrame per level from leaves to roots.

    Each DataFrame has replica, archive, node, digest and `parent` columns. A record's node is its offset.
    """

    records: DataFrame
    levels: Sequence[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """The root of each tree, with columns replica, archive, root (hex), n_records and n_bytes."""
        root = lower(F.hex("digest")).alias("root")
        return self.levels[-1].select(
            "replica", "archive", root, "n_records", "n_bytes"
        )


def read_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Read and hash all files under each replica's folder.

    Returns the columns replica, archive, offset, length, record_id, target_uri and digest.

    `archive` is the file path relative to the folder. Uncompressed files are read in splits and compressed files as a
    stream. Non-negative offsets refer to the uncompressed bytes. A record extends from one 'WARC/1.' followed by a
    header to the next, regardless of its declared length, so a corrupt length cannot hide later records. Any bytes
    before the first record become a record with a null ID. A task holds one record at a time, so even the largest
    record must fit in task memory.

    Every file, even an empty one, also gets file-level rows at negative offsets. A truncated compressed stream
    therefore yields the records before the truncation and is still hashed to its last byte. A file that Spark skips
    because its name starts with '_' or '.' only gets a size row, with a digest that matches no other replica's.
    """
    file_sizes = {
        replica: Folder(spark, folder).file_sizes()
        for replica, folder in replicas.items()
    }
    chunks = [
        _read_record_chunks(spark, replica, folder)
        for replica, folder in replicas.items()
    ]
    chunks += [
        _read_raw_chunks(spark, replica, replicas[replica], extension)
        for replica, names in file_sizes.items()
        for extension in _COMPRESSED_EXTENSIONS
        if any(name.endswith(extension) for name in names)
    ]
    return union_all(
        [
            _merge_chunks_into_records(materialize(union_all(chunks))),
            _build_file_size_rows(spark, file_sizes),
        ]
    )


def build_forest(
    records: DataFrame, leaf_bytes: int = 1 << 16, fanout: int = 64, height: int = 3
) -> MerkleForest:
    """Build a Merkle tree per replica and archive from `read_records` output, with `height` levels below the root.

    A leaf covers a range of `leaf_bytes` and an inner node has up to `fanout` children, so by default a root has one
    child per 256 MB. Rows with a null replica, archive or offset are dropped, and duplicate rows count once. A null
    digest or length is treated like any other value. Extra columns are ignored.
    """
    if min(leaf_bytes, height) < 1 or fanout < 2:
        raise ValueError(
            f"A tree needs leaves, a height and a fanout of 2 or more: {leaf_bytes}, {height}, {fanout}."
        )
    valid_records = records.dropna(subset=["replica", "archive", "offset"]).selectExpr(
        "replica",
        "archive",
        "offset AS node",
        "length",
        "record_id",
        "target_uri",
        "digest",
    )
    valid_records = materialize(
        valid_records.distinct().withColumn("parent", expr(f"node DIV {leaf_bytes}"))
    )
    child_level = valid_records.selectExpr(
        "*", "int(node >= 0) AS n_records", "IF(node >= 0, length, 0) AS n_bytes"
    )
    levels = []
    for level in range(height + 1):
        children = sort_array(collect_list(struct("node", "n_bytes", "digest")))
        nodes = child_level.groupBy(
            "replica", "archive", col("parent").alias("node")
        ).agg(
            unhex(sha2(concat(lit(f"{level}:"), to_json(children)), 256)).alias(
                "digest"
            ),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        child_level = materialize(
            nodes.withColumn(
                "parent", expr(f"node DIV {fanout}" if level + 1 < height else "0L")
            )
        )
        levels.append(child_level)
    return MerkleForest(valid_records, levels)


def find_mismatched_leaves(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return the leaves (archive, node) that differ between replicas, descending only into mismatched nodes."""
    mismatched = None
    for level in reversed(forest.levels):
        nodes = level.filter(col("replica").isin(list(replicas)))
        nodes = nodes if mismatched is None else _filter_child_nodes(nodes, mismatched)
        replicas_match = (F.count("*") == len(set(replicas))) & (
            F.min("digest") == F.max("digest")
        )
        comparisons = nodes.groupBy(*_NODE_KEY).agg(replicas_match.alias("agreed"))
        mismatched, count = materialize_counting(
            comparisons.filter("NOT agreed").select(*_NODE_KEY)
        )
        mismatched = broadcast_if_small(mismatched, count)
        if not count:
            break
    return mismatched


def audit_replica(forest: MerkleForest, trusted: str, replica: str) -> DataFrame:
    """Diff a replica against the trusted one, returning archive, status, offset, length, record_id and target_uri.

    A trusted record is 'altered' if the replica has different bytes under its ID or at its offset, and 'missing' if it
    has no match, so every record of a lost archive is 'missing'. Consecutive records found at other offsets in the
    replica are reported as one 'moved' row with the first record's ID. A replica record with no trusted match is
    'unexpected', the only status whose offset and length refer to the replica. Records with identical bytes or IDs are
    matched in offset order.

    If the files differ but their records do not, a single row is returned: 'stored_differently' with the raw byte
    range, or 'unreadable' if Spark cannot open them. An archive has no rows if and only if its two roots are equal.
    """
    candidates = _filter_child_nodes(
        forest.records, find_mismatched_leaves(forest, [trusted, replica])
    )
    candidates = materialize(candidates.filter(col("replica").isin(trusted, replica)))
    record_diffs = materialize(_diff_records(candidates.filter("node >= 0"), trusted))
    reported_archives = broadcast_if_small(
        *materialize_counting(record_diffs.select("archive").distinct())
    )
    file_diffs = _diff_files(
        candidates.filter("node < 0").join(reported_archives, "archive", "left_anti")
    )
    return union_all(
        [
            record_diffs.filter("status != 'moved'"),
            _merge_adjacent_records(record_diffs.filter("status = 'moved'")),
            file_diffs,
        ]
    )


def build_audit_report(forest: MerkleForest, trusted: str, replica: str) -> DataFrame:
    """Report each archive's root and record count in both replicas, with one row per finding or one 'intact' row."""
    roots = forest.roots.filter(col("replica").isin(trusted, replica)).groupBy(
        "archive"
    )
    aggregations = first("root").alias("root"), first("n_records").alias("records")
    roots, archive_count = materialize_counting(
        roots.pivot("replica", [trusted, replica]).agg(*aggregations)
    )
    intact = roots.filter(f"`{trusted}_root` = `{replica}_root`").withColumn(
        "status", lit("intact")
    )
    return union_all(
        [
            broadcast_if_small(roots, archive_count).join(
                audit_replica(forest, trusted, replica), "archive"
            ),
            intact,
        ]
    )


def _read_record_chunks(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    header = make_valid_utf8(substring_index("value", "\r\n\r\n", 1))

    def extract_header_field(name: str) -> Column:
        return nullif(
            regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
        )

    extra_columns = {
        "is_stored": lit(False),
        "opens": header.rlike(_HEADER_START_PATTERN),
        "record_id": extract_header_field("WARC-Record-ID"),
        "target_uri": extract_header_field("WARC-Target-URI"),
    }
    return _hash_chunks(
        spark,
        replica,
        folder,
        RECORD_START.encode(),
        {"ignoreCorruptFiles": True},
        extra_columns,
    )


def _read_raw_chunks(
    spark: SparkSession, replica: str, folder: str, extension: str
) -> DataFrame:
    passthrough_options = {
        "pathGlobFilter": f"*{extension}",
        "ignoreCorruptFiles": False,
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        # Spark's bundled Hadoop client reads this setting under the shaded prefix.
        **{
            f"{prefix}io.compress.passthrough.extension": extension
            for prefix in ("", "org.apache.hadoop.shaded.")
        },
    }
    extra_columns = {"is_stored": lit(True), "opens": lit(True)}
    return _hash_chunks(
        spark, replica, folder, _GZIP_MAGIC, passthrough_options, extra_columns
    )


def _hash_chunks(
    spark: SparkSession,
    replica: str,
    folder: str,
    delimiter: bytes,
    options: Mapping,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Split a folder's files on a delimiter and hash each chunk with its delimiter. `order` increases within a split."""
    # The text reader returns bytes unchanged, even invalid UTF-8. The encoding option only applies to the delimiter.
    reader = spark.read.options(
        **options, lineSep=delimiter.decode("latin-1"), encoding="ISO-8859-1"
    )
    # The file path is a URI, so escape '+' to keep url_decode from turning it into a space.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    depth = sum(map(bool, Folder(spark, folder).location.split("/")))
    return reader.text(folder, recursiveFileLookup=True).select(
        lit(replica).alias("replica"),
        regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "").alias("archive"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("order"),
        lit(len(delimiter)).alias("mark_length"),
        (octet_length("value") + len(delimiter)).alias("length"),
        unhex(sha2(concat(lit(delimiter), col("value").cast("binary")), 256)).alias(
            "digest"
        ),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def _merge_chunks_into_records(chunks: DataFrame) -> DataFrame:
    """Compute chunk offsets and merge each chunk whose `opens` is false into the preceding record and its digest."""
    stream_key = [*_FILE_KEY, "is_stored"]
    split_key = [*stream_key, "split"]
    split_window = Window.partitionBy(*split_key).orderBy("order")
    stream_window = Window.partitionBy(*stream_key).orderBy("split")
    chunks = chunks.withColumn(
        "start", F.sum("length").over(split_window) - col("length") - col("mark_length")
    )
    chunks = chunks.withColumn(
        "opened_at", F.max(when(col("opens"), col("start"))).over(split_window)
    )
    splits = chunks.groupBy(*split_key).agg(
        F.sum("length").alias("length"), F.max("opened_at").alias("opened_at")
    )
    splits = splits.withColumn(
        "shift", F.sum("length").over(stream_window) - col("length")
    )
    prev_record_start = F.max(expr("shift + opened_at")).over(
        stream_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = chunks.join(
        splits.select(*split_key, "shift", prev_record_start.alias("carried")),
        split_key,
    )
    # A file's first chunk (usually empty) has no leading delimiter, so its computed start is negative.
    with_offsets = with_offsets.withColumn(
        "length", expr("length + least(shift + start, 0)")
    ).filter("length > 0")
    parts = sort_array(
        collect_list(struct("split", "order", "digest", "record_id", "target_uri"))
    )
    records = with_offsets.groupBy(
        *stream_key, expr("greatest(coalesce(shift + opened_at, carried), 0) AS offset")
    )
    return records.agg(
        F.sum("length").alias("length"), parts.alias("parts")
    ).selectExpr(
        *_FILE_KEY,
        "IF(is_stored, -2 - offset, offset) AS offset",
        "length",
        "parts[0].record_id AS record_id",
        "parts[0].target_uri AS target_uri",
        "IF(size(parts) = 1, parts[0].digest, unhex(sha2(to_json(parts.digest), 256))) AS digest",
    )


def _build_file_size_rows(
    spark: SparkSession, file_sizes: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    schema = pa.schema(
        {"replica": pa.string(), "archive": pa.string(), "length": pa.int64()}
    )
    rows = [
        dict(zip(schema.names, (replica, *file)))
        for replica in file_sizes
        for file in file_sizes[replica].items()
    ]
    digest = unhex(
        sha2(concat_ws(":", "length", when(_is_unreadable(), col("replica"))), 256)
    )
    files = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return files.withColumns({"offset": lit(-1), "digest": digest})


def _is_unreadable() -> Column:
    return col("archive").rlike(_HIDDEN_PATH_PATTERN) & (col("length") > 0)


def _diff_records(candidates: DataFrame, trusted: str) -> DataFrame:
    candidates = candidates.withColumns(
        {"is_trusted": col("replica") == trusted, "status": lit(None).cast("string")}
    )
    # Fall back to the offset when the ID is null, so that records without an ID do not all match each other.
    id_keys = ["record_id", when(col("record_id").isNull(), col("node"))]
    for status, keys in (
        ("intact", ["node", "length", "digest"]),
        ("moved", ["length", "digest"]),
        ("altered", id_keys),
        ("altered", ["node"]),
    ):
        candidates = _match_records(candidates, keys, status)
    unmatched_status = when(col("is_trusted"), "missing").otherwise("unexpected")
    findings = candidates.filter(
        "status IS NULL OR (is_trusted AND status != 'intact')"
    )
    return findings.withColumns(
        {"status": coalesce("status", unmatched_status), "offset": col("node")}
    ).select(*_FINDING_COLUMNS)


def _merge_adjacent_records(records: DataFrame) -> DataFrame:
    """Merge contiguous records into runs. An offset is a run boundary if only one record starts or ends there."""
    boundaries = records.withColumn(
        "offset", expr("explode(array(offset, offset + coalesce(length, 1)))")
    )
    boundaries = boundaries.groupBy("archive", "offset").agg(
        F.count("*").alias("sides"), F.min(struct(*_FINDING_COLUMNS)).alias("of")
    )
    boundaries = materialize(boundaries.filter("sides = 1").select("of.*"))
    spans = add_lead_columns(boundaries, ["archive"], ["offset"], "offset", ["end"])
    runs = spans.join(records, ["archive", "offset"], "left_semi")
    return runs.withColumn("length", col("end") - col("offset")).select(
        *_FINDING_COLUMNS
    )


def _diff_files(candidates: DataFrame) -> DataFrame:
    """Return one row per archive with the raw byte range that may differ, defaulting to the whole file."""
    mismatched = (
        candidates.groupBy("archive", "node", "length", "digest")
        .count()
        .filter("count = 1")
    )
    start = when(col("node") < -1, -2 - col("node"))
    return mismatched.groupBy("archive").agg(
        when(bool_or(_is_unreadable()), "unreadable")
        .otherwise("stored_differently")
        .alias("status"),
        coalesce(F.min(start), lit(0)).alias("offset"),
        coalesce(F.max(start + col("length")) - F.min(start), F.max("length")).alias(
            "length"
        ),
    )


def _filter_child_nodes(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    return nodes.join(
        parents.toDF("archive", "parent"), ["archive", "parent"], "left_semi"
    )


def _match_records(
    records: DataFrame, keys: list[Column | str], status: str
) -> DataFrame:
    """Pair unmatched records one-to-one across the two replicas by `keys`, and set `status` on each pair."""
    key_window = Window.partitionBy("archive", *keys)
    running_window = key_window.orderBy("node", "digest").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_unmatched = col("status").isNull()
    is_trusted = col("is_trusted")
    trusted_count = count_if(is_unmatched & is_trusted)
    replica_count = count_if(is_unmatched & ~is_trusted)
    rank = when(is_trusted, trusted_count.over(running_window)).otherwise(
        replica_count.over(running_window)
    )
    has_match = rank <= least(
        trusted_count.over(key_window), replica_count.over(key_window)
    )
    return records.withColumn("status", coalesce("status", when(has_match, status)))

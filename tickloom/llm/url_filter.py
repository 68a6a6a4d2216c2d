"""Allow or block URLs using host and path rules stored in a sorted, memory-mapped index.

Entries are sorted by their 64-bit xxHash digest. Tasks write the index as *shards*, one Arrow file
per digest range. Each executor memory-maps one copy that all of its workers share, and the pages
are never shuffled. A URL is looked up in two steps: the entries for its host and parent domains
list the path lengths that have rules, then only path prefixes of those lengths are probed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    size,
    split,
    xxhash64,
)

from tickloom.llm.blocks import explode_indices
from tickloom.llm.documents import ascii_lower, with_struct_fields
from tickloom.session import scratch_folder, materialise
from tickloom.sources.files import Folder

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

# Maximum index size on each executor's disk: enough for a few hundred million rules.
MAX_INDEX_BYTES = 16 << 30
SHARD_BYTES = 64 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class UrlFilter:
    """An index of URL rules that has been distributed to the executors."""

    shard_files: tuple[str, ...]
    max_labels: int

    @classmethod
    def build(cls, rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES) -> UrlFilter:
        """Index ``(host, path, verdict)`` rules, raising if the index would exceed ``max_bytes``.

        A path must be empty or start with ``/``; null is treated as empty. Rules with an invalid
        path, a missing host or an unknown verdict are ignored. If a rule is listed with both
        verdicts, ``BLOCK`` takes precedence.
        """
        entries = materialise(_build_index_entries(rules), "url-entries")
        row_bytes = octet_length("entry") + 4 * size("path_lengths") + 32
        n_bytes, max_labels = entries.agg(F.sum(row_bytes), F.max("labels")).first()
        if (n_bytes or 0) > max_bytes:
            raise ValueError(
                f"the rules need {n_bytes} bytes, but max_bytes is {max_bytes}"
            )
        paths = _write_shards(entries.drop("labels"), 1 + (n_bytes or 0) // SHARD_BYTES)
        for path in paths:
            rules.sparkSession.sparkContext.addFile(path)
        return cls(tuple(path.rpartition("/")[2] for path in paths), max_labels or 1)

    def apply(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on the ``url`` column.

        The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to a
        ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host
        and all subdomains when its path is a prefix of the URL's. The longest matching rule is
        used, with ties broken by the longer host. If none matches, ``rule`` is null and the verdict
        is ``default``. Rows are evaluated independently, regardless of length or duplicates.
        Existing columns with these names are replaced, and empty input gives empty output.
        """
        parsed = pages.withColumns(
            {"host": ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
        )
        best_match = _best_rule(self.shard_files, self.max_labels)
        pages_with_rules = with_struct_fields(parsed, best_match, ["rule", "verdict"])
        return pages_with_rules.withColumn("verdict", coalesce("verdict", lit(default)))


def probe(shards: Sequence[pa.Table], keys: Sequence[str]) -> dict[int, dict]:
    """Look up ``keys`` and map each found key's position to its index row, in ascending order."""
    hashes = (xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys)
    digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
    key_array = pa.array(keys, pa.string())
    matches = {}
    for shard in shards:
        shard_digests = shard["digest"].to_numpy()
        in_range = np.flatnonzero(
            (digests >= shard_digests[0]) & (digests <= shard_digests[-1])
        )
        starts = np.searchsorted(shard_digests, digests[in_range], "left")
        parent_indices, offsets = explode_indices(
            np.searchsorted(shard_digests, digests[in_range], "right") - starts
        )
        key_indices = in_range[parent_indices]
        rows = shard.take(starts[parent_indices] + offsets)
        is_match = pc.equal(rows["entry"], key_array.take(key_indices))
        matches.update(
            zip(
                key_indices[is_match.to_numpy()].tolist(),
                rows.filter(is_match).to_pylist(),
            )
        )
    return {position: matches[position] for position in sorted(matches)}


def _write_shards(entries: DataFrame, n_shards: int) -> list[str]:
    """Write ``entries`` from the executors to the shared folder and return the shard paths."""

    def serialise_shard(shard: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_table(shard.sort_by("digest").combine_chunks())
        return pa.table({"content": [sink.getvalue().to_pybytes()]})

    spark = entries.sparkSession
    shard_id = shiftright((shiftright("digest", 32) + (1 << 31)) * n_shards, 32)
    serialised_shards = entries.groupBy(shard_id).applyInArrow(
        serialise_shard, "content binary"
    )
    folder = Folder(spark, scratch_folder(spark, "url-rules")).child("shards")
    # The text writer copies each row's bytes verbatim. Arrow stops before the appended newline.
    text_writer = serialised_shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    text_writer.text(folder.path, compression="none")
    return folder.find("part-*")


@contextmanager
def _memory_map_shards(shard_files: Sequence[str]) -> Iterator[list[pa.Table]]:
    """Memory-map this executor's non-empty shards. Only the memory pages accessed are read."""
    with ExitStack() as stack:
        files = [
            stack.enter_context(pa.memory_map(SparkFiles.get(name)))
            for name in shard_files
        ]
        yield [pa.ipc.open_stream(file).read_all() for file in files if file.size()]


def _best_rule(shard_files: Sequence[str], max_labels: int) -> Column:
    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        with _memory_map_shards(shard_files) as shards:
            best_matches = _match_rules(
                shards, max_labels, hosts.to_pylist(), paths.to_pylist()
            )
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return find_best_rule("host", "path")


def _match_rules(
    shards: Sequence[pa.Table], max_labels: int, hosts: list[str], paths: list[str]
) -> list[tuple[str | None, str | None]]:
    """Return the longest matching rule and its verdict for each URL."""
    domains = [
        (url_index, ".".join(labels[start:]))
        for url_index, labels in enumerate(
            host.rsplit(".", max_labels)[-max_labels:] for host in hosts
        )
        for start in range(len(labels))
    ]
    candidates = []
    for position, row in probe(shards, [domain for _, domain in domains]).items():
        url_index, domain = domains[position]
        lengths = (n for n in row["path_lengths"] if n <= len(paths[url_index]))
        candidates += [(url_index, domain + paths[url_index][:n]) for n in lengths]

    best_matches = [(None, None)] * len(hosts)
    for position, row in probe(shards, [rule for _, rule in candidates]).items():
        url_index, rule = candidates[position]
        if len(rule) > len(best_matches[url_index][0] or ""):
            best_matches[url_index] = rule, row["verdict"]
    return best_matches


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build an entry per rule with its verdict, and per host with its rules' path lengths."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_well_formed = (host != "") & ((path == "") | path.startswith("/"))
    valid_rules = rules.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK))
    rule_entry = concat(host, path), col("verdict"), lit(None)
    host_entry = host, lit(None), length(path)
    entries = valid_rules.select(
        F.stack(lit(2), *rule_entry, *host_entry).alias(
            "entry", "verdict", "path_length"
        ),
        size(split(host, r"\.")).alias("labels"),
    )
    return entries.groupBy(xxhash64("entry").alias("digest"), "entry").agg(
        F.max("verdict").alias("verdict"),
        collect_set("path_length").alias("path_lengths"),
        F.max("labels").alias("labels"),
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)

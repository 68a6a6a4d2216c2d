"""Find the edges of a corpus's De Bruijn graph that occur in more than one document.

An *edge* is a ``k``-word n-gram, linking its ``k - 1``-word prefix to its suffix. There are about
as many edges as words, so their occurrences (``sightings``) are shuffled in compressed packets of
about six bytes per edge. Edges are hashed into fixed-size *buckets*. A large corpus has so many
buckets that packets are repartitioned in stages to avoid tiny packets. Within a bucket, edges are
matched by a short fingerprint, so the results contain a few false positives until verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tickloom.llm.blocks import (
    TextBlock,
    rebatch_by_size,
    run_start_mask,
    explode_indices,
)

FINGERPRINT_BITS = 32

_BLOCK_BYTES = 6 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20
_SIGHTINGS_AT_ONCE = 1_000_000
_MAX_FAN_OUT = 2_048

_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("bucket", "<i4")]
)
_MATCH_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("source_id", "<i8"), ("source_start", "<i4")]
)
_PACKET_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "sightings": pa.binary(), "matches": pa.binary()}
)
_PACKET_SCHEMA = "bucket int, sightings binary, matches binary"
_MATCH_SCHEMA = "doc_id long, start int, source_id long, source_start int"


def find_repeated_edges(
    texts: DataFrame, k: int, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``(doc_id, start, source_id, source_start)``, linking edges to earlier occurrences.

    Only the first occurrence of an edge in each document is reported. Each block of texts matches
    its own duplicates locally and emits one occurrence per edge, so hot edges do not skew buckets.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (1 + n_bytes // (n_partitions * _TEXT_BYTES_PER_BUCKET))
    n_stages = max(math.ceil(math.log(n_buckets, _MAX_FAN_OUT)), 1)
    fan_out = math.ceil(n_buckets ** (1 / n_stages))

    # Each packet covers ``span`` consecutive buckets and is keyed by the first of them.
    span = fan_out ** (n_stages - 1)
    emit_packets = partial(
        _emit_block_packets,
        k=k,
        n_buckets=n_buckets,
        span=span,
        fingerprint_bits=fingerprint_bits,
    )
    packets = texts.select("doc_id", "text").mapInArrow(emit_packets, _PACKET_SCHEMA)
    while span > 1:
        salt = pmod(
            xxhash64("sightings"), lit(math.ceil(n_partitions * span / n_buckets))
        )
        shuffled = packets.repartition(
            n_partitions, "bucket", salt
        ).sortWithinPartitions("bucket")
        span //= fan_out
        packets = shuffled.mapInArrow(
            partial(_repartition_packets, span=span), _PACKET_SCHEMA
        )

    # With only a few buckets per partition, hash partitioning would cause heavy skew.
    buckets = packets.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(_match_bucket, _MATCH_SCHEMA)


def first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    codes = pd.factorize(values)[0]
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]


def _emit_block_packets(
    batches: Iterator[pa.RecordBatch],
    k: int,
    n_buckets: int,
    span: int,
    fingerprint_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each text block's local matches and the first occurrence of each of its edges."""
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        rows = batch.sort_by("doc_id")
        block = TextBlock(rows["text"])
        hashes, offsets = block.windows(block.word_hashes(), k)
        row_idx, starts = explode_indices(np.diff(offsets))
        ids = rows["doc_id"].to_numpy()[row_idx]
        first_idx = first_occurrences(hashes)
        buckets = (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32

        repeat_idx = np.flatnonzero(row_idx != row_idx[first_idx])
        repeat_idx = repeat_idx[
            ~pd.Index(row_idx[repeat_idx] << 32 | first_idx[repeat_idx]).duplicated()
        ]
        if len(repeat_idx):
            columns = [
                ids[repeat_idx],
                starts[repeat_idx],
                ids[first_idx[repeat_idx]],
                starts[first_idx[repeat_idx]],
            ]
            matches = _pack(np.rec.fromarrays(columns, _MATCH_DTYPE))
            packet = {"bucket": buckets.sum() % n_buckets, "matches": matches}
            yield pa.RecordBatch.from_pylist([packet], _PACKET_ARROW_SCHEMA)

        unique_idx = np.flatnonzero(first_idx == np.arange(len(first_idx)))
        fingerprints = hashes[unique_idx] & np.uint64((1 << fingerprint_bits) - 1)
        columns = [
            fingerprints,
            ids[unique_idx],
            starts[unique_idx],
            buckets[unique_idx],
        ]
        yield _build_packets(np.rec.fromarrays(columns, _OCCURRENCE_DTYPE), span)


def _repartition_packets(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Repack occurrences into narrower bucket ranges. Matches pass through unchanged."""
    buffer, n_buffered = [], 0
    for batch in batches:
        yield batch.filter(batch["matches"].is_valid())
        for packet in batch["sightings"].drop_null():
            buffer.append(_unpack([packet], _OCCURRENCE_DTYPE))
            n_buffered += len(buffer[-1])
            if n_buffered >= _SIGHTINGS_AT_ONCE:
                yield _build_packets(np.concatenate(buffer), span)
                buffer, n_buffered = [], 0
    if buffer:
        yield _build_packets(np.concatenate(buffer), span)


def _build_packets(sightings: np.ndarray, span: int) -> pa.RecordBatch:
    """Build one packet per range of ``span`` buckets, preserving occurrence order within each."""
    packet_keys = (sightings["bucket"] // span * span).astype(np.int64)
    sorted_keys = np.sort(packet_keys << 32 | np.arange(len(sightings)))
    packet_keys, sightings = sorted_keys >> 32, sightings.take(sorted_keys & 0xFFFFFFFF)
    packets = [
        {"bucket": packet_keys[start], "sightings": _pack(sightings[start:end])}
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(packet_keys)), len(sorted_keys)]
        )
    ]
    return pa.RecordBatch.from_pylist(packets, _PACKET_ARROW_SCHEMA)


def _match_bucket(packets: pa.Table) -> pa.Table:
    cross_block_matches = _match_occurrences(
        _unpack(packets["sightings"].drop_null(), _OCCURRENCE_DTYPE)
    )
    matches = np.concatenate(
        [cross_block_matches, _unpack(packets["matches"].drop_null(), _MATCH_DTYPE)]
    )
    return pa.table({name: matches[name].copy() for name in _MATCH_DTYPE.names})


def _match_occurrences(sightings: np.ndarray) -> np.ndarray:
    """Match each repeated occurrence to the earliest one with the same fingerprint."""
    positions = np.arange(len(sightings))
    sorted_keys = np.sort(sightings["fingerprint"].astype(np.int64) << 32 | positions)
    is_first = run_start_mask(sorted_keys >> 32)
    has_duplicates = ~(is_first & np.roll(is_first, -1))
    repeat_idx = sorted_keys[has_duplicates] & 0xFFFFFFFF
    is_first = is_first[has_duplicates]
    ids = sightings["doc_id"][repeat_idx]
    starts = sightings["start"][repeat_idx]

    group_starts = np.flatnonzero(is_first)
    group_idx = np.cumsum(is_first) - 1
    source_ids = np.minimum.reduceat(ids, group_starts)[group_idx]
    starts_in_source = np.where(ids == source_ids, starts, np.iinfo(np.int32).max)
    source_starts = np.minimum.reduceat(starts_in_source, group_starts)[group_idx]
    matches = np.rec.fromarrays([ids, starts, source_ids, source_starts], _MATCH_DTYPE)
    return matches[(ids != source_ids) | (starts != source_starts)]


def _pack(records: np.ndarray) -> bytes:
    """Delta-encode ``doc_id`` in place, then byte-shuffle and compress the records."""
    records["doc_id"] = np.diff(records["doc_id"], prepend=0)
    byte_planes = np.frombuffer(records, np.uint8).reshape(-1, records.itemsize).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packets: Iterable[pa.Scalar], dtype: np.dtype) -> np.ndarray:
    chunks = []
    for packet in packets:
        byte_planes = np.frombuffer(zstandard.decompress(packet.as_py()), np.uint8)
        chunk = byte_planes.reshape(dtype.itemsize, -1).T.flatten()
        ids = chunk.view(dtype)["doc_id"]
        ids[:] = np.cumsum(ids)
        chunks.append(chunk)
    return np.frombuffer(b"".join(chunks), dtype)

"""Read and write token ids in a compact binary format.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, so that most fit in one byte of the
variable-length encoding. An output directory contains:

- `frames`: the binary files, which hold the documents in ascending `doc_id` order when sorted by file name;
- `ranks`: a Parquet table of `rank`, `token_id` and `count`;
- `parts`: a Parquet table of each `part` (a range partition of documents) and its `start` (global token offset).

A file is a sequence of frames. Each frame has a header, one entry per document, the control bytes, the data bytes and
a line feed, all little-endian. The files are written with Spark's text writer, which passes bytes through unchanged,
so they are committed safely on any file system. This is also why their names end in `.txt`.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm import varbyte
from catchment.llm.batches import (
    SLICE_BYTES,
    Columns,
    WorkerSingleton,
    counts_to_offsets,
    get_byte_lengths,
    apply_text_udf,
    pack_rows,
    slices,
    unpack_rows,
)
from catchment.llm.pieces import PieceEncoder, load_tokenizer
from catchment.llm.rows import row_key
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize, temporary_tables
from catchment.session import eager_shuffle_cleanup

_MAGIC = b"TOK1"
# `offset` is the number of tokens in the partition's preceding frames.
_HEADER_DTYPE = np.dtype(
    [
        ("magic", "S4"),
        ("part", "<u4"),
        ("offset", "<i8"),
        ("documents", "<u4"),
        ("ids", "<u4"),
        ("data_bytes", "<u4"),
    ]
)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("ids", "<u4")])


class _Frame(NamedTuple):
    part: int
    offset: int
    entries: np.ndarray
    control: np.ndarray
    data: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    definition: str,
    end_id: int = 0,
    frames_per_file: int = 16,
) -> None:
    """Tokenize each text using a tokenizer's JSON definition, append `end_id`, and write the ids to a new directory.

    Only `doc_id` and the token ids are stored. A null or empty text produces just `end_id`. Rows sharing a `doc_id`
    are written consecutively in a deterministic order, and null `doc_id`s sort last. Frequency ties are broken by
    token id. A frame holds about a million tokens, and each file must fit in a reader's memory.
    """
    spark = docs.sparkSession
    vocab_size = 1 + max(end_id, *load_tokenizer(definition).get_vocab().values())
    id_type = np.min_scalar_type(vocab_size - 1)
    encoder = WorkerSingleton(spark, partial(_build_library_encoder, definition))
    ids = apply_text_udf(partial(_tokenise, encoder, end_id, id_type), "ids binary")[
        "ids"
    ]
    keyed_df = docs.select(row_key().alias("key"), ids.alias("ids"))
    with temporary_tables(), eager_shuffle_cleanup(spark):
        # Token ids have no long repeated runs, so only a codec with entropy coding compresses them.
        tokens_df = materialize(keyed_df.select("key.*", "ids"), compression="zstd")
        ranking = _rank_token_ids(tokens_df, id_type, vocab_size)
        create_local_df(
            spark, ranking, "rank int, token_id int, count bigint"
        ).coalesce(1).write.parquet(f"{path}/ranks")
        rank_of = np.zeros(vocab_size, np.uint32)
        rank_of[[token_id for _, token_id, _ in ranking]] = np.arange(len(ranking))

        sort_cols = tokens_df.drop("ids").columns
        sorted_df = tokens_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        frames_df = sorted_df.mapInArrow(
            partial(_encode_frames, rank_of, id_type), "frame binary"
        )
        writer = frames_df.select(F.col("frame").cast("string")).write.option(
            "maxRecordsPerFile", frames_per_file
        )
        writer.text(f"{path}/frames", compression="none", lineSep="\n")
    _write_part_index(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")
    partition_offsets = dict(spark.read.parquet(f"{path}/parts").collect())

    def decode_documents(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for frame in _parse_frames(file_batches):
            doc_offsets = counts_to_offsets(frame.entries["ids"])
            ids = rank_to_id.take(
                varbyte.unpack(frame.control, frame.data, doc_offsets[-1])
            )
            columns = {
                "doc_id": pa.array(
                    frame.entries["doc_id"].copy(), mask=frame.entries["no_id"].copy()
                ),
                "start": partition_offsets[frame.part]
                + frame.offset
                + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": pack_rows(ids, doc_offsets),
            }
            yield pa.record_batch(columns)

    return _files(spark, path).mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_library_encoder(definition: str) -> PieceEncoder:
    tokenizer = load_tokenizer(definition)

    def encode_pieces(pieces: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        )

    return PieceEncoder(definition, encode_pieces)


def _tokenise(
    encoder: WorkerSingleton, end_id: int, id_type: np.dtype, texts: list[bytes]
) -> Columns:
    ids, counts = encoder.get().encode(texts)
    return {
        "ids": pack_rows(
            np.insert(ids.astype(id_type), np.cumsum(counts), end_id),
            counts_to_offsets(counts + 1),
        )
    }


def _rank_token_ids(
    tokens_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> list[tuple[int, int, int]]:
    """Return (rank, id, count) for each token id in use. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for _, ids in _iter_token_slices(batches, id_type):
            counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals_df = (
        tokens_df.select("ids")
        .mapInArrow(count_tokens, "token_id bigint, count bigint")
        .groupBy("token_id")
        .sum("count")
    )
    sorted_totals = sorted(totals_df.collect(), key=lambda row: (-row[1], row[0]))
    return [(rank, *row) for rank, row in enumerate(sorted_totals)]


def _iter_token_slices(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row_slice in slices(get_byte_lengths(batch["ids"]), SLICE_BYTES):
            yield batch[row_slice], unpack_rows(batch["ids"][row_slice], id_type)


def _encode_frames(
    rank_of: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for rows, ids in _iter_token_slices(batches, id_type):
        entries = np.empty(len(rows), _ENTRY_DTYPE)
        entries["doc_id"], entries["no_id"] = rows["id"].to_numpy(), rows[
            "no_id"
        ].to_numpy(zero_copy_only=False)
        entries["ids"] = get_byte_lengths(rows["ids"]) // id_type.itemsize
        control, data = varbyte.pack(rank_of.take(ids))
        header = np.array(
            (_MAGIC, partition_id, offset, len(rows), len(ids), len(data)),
            _HEADER_DTYPE,
        )
        yield pa.record_batch(
            {
                "frame": [
                    b"".join(
                        section.tobytes()
                        for section in (header, entries, control, data)
                    )
                ]
            }
        )
        offset += len(ids)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/frames").select("content")


def _parse_frames(file_batches: Iterator[pa.RecordBatch]) -> Iterator[_Frame]:
    for content in (content for batch in file_batches for content in batch["content"]):
        remaining = np.frombuffer(content.as_buffer(), np.uint8)
        while len(remaining):
            magic, partition_id, offset, num_docs, num_tokens, data_size = (
                remaining[: _HEADER_DTYPE.itemsize].view(_HEADER_DTYPE).item()
            )
            sizes = [
                _HEADER_DTYPE.itemsize,
                num_docs * _ENTRY_DTYPE.itemsize,
                varbyte.control_size(num_tokens),
                data_size,
                1,
            ]
            _, entries, control, data, terminator, remaining = np.split(
                remaining, np.cumsum(sizes)
            )
            if magic != _MAGIC or terminator.tobytes() != b"\n":
                raise ValueError("a token file is damaged")
            yield _Frame(
                partition_id, offset, entries.view(_ENTRY_DTYPE), control, data
            )


def _write_part_index(spark: SparkSession, path: str) -> None:
    """Write the partition offset index from the committed files. Only one total per write task is collected."""

    def count_frame_tokens(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for frame in _parse_frames(file_batches):
            yield pa.record_batch(
                {"part": [frame.part], "ids": [int(frame.entries["ids"].sum())]}
            )

    totals = dict(
        _files(spark, path)
        .mapInArrow(count_frame_tokens, "part bigint, ids bigint")
        .groupBy("part")
        .sum("ids")
        .collect()
    )
    partition_ids = sorted(totals)
    offsets = zip(
        partition_ids,
        counts_to_offsets(
            [totals[partition_id] for partition_id in partition_ids]
        ).tolist(),
    )
    create_local_df(spark, offsets, "part int, start bigint").coalesce(1).write.parquet(
        f"{path}/parts"
    )

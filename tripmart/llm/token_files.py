"""Read and write a tokenized corpus as flat files that training jobs can memory-map.

Each folder contains shards in ascending ``doc_id`` order. All numbers are little-endian.

==========================  =====================================================================
``shard-NNNNNN.tokens``     uint16, or uint32 if needed: token ids
``shard-NNNNNN.offsets``    uint64: start offset of each document, followed by the token count
``shard-NNNNNN.doc_ids``    int64: document ids
``manifest/``               JSON Lines, one record per shard, with its document and token offsets
==========================  =====================================================================

The manifest is written last, and only the shards that it lists belong to the corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import files
from tripmart.llm.arrays import (
    counts_to_offsets,
    split_by_size,
    slice_text_batches,
    to_binary,
)
from tripmart.llm.tables import prepare_texts, measure
from tripmart.llm.tokens import ENCODER_SLICE_BYTES, ID_TYPE, Encoder, Vocabulary

_SHARD_SCHEMA = "shard int, id_type string, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, document_base long, token_base long"
_OFFSET_TYPE, _DOC_ID_TYPE = "<u8", "<i8"
_IDS_PER_BATCH = 2**21


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_bytes: int = 2**26,
) -> DataFrame:
    """Tokenize ``docs`` into ``folder``, appending ``end_id`` to each, and return the manifest.

    A single shuffle range-partitions the texts into partitions of about ``shard_bytes``. Each task
    streams its partition to temporary shard files and renames them once complete. Retries are
    idempotent. ``folder`` must be mounted on all executors or be in a store that PyArrow can write
    to, and must not already contain a manifest.

    Null or empty texts are encoded as just ``end_id``, and empty input produces an empty manifest.
    Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus.")
    id_type = vocabulary.narrowest_type(end_id)
    texts = prepare_texts(docs)
    num_shards = max(
        measure(texts)[1] // shard_bytes + 1, spark.sparkContext.defaultParallelism
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, ENCODER_SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = Encoder(vocabulary, end_id)
        doc_ids, lengths = [], []
        with _open_atomic_writer(_get_shard_path(folder, shard, "tokens")) as stream:
            for batch in chain([first_batch], slices):
                token_ids, offsets = encoder.encode(batch["text"])
                stream.write(token_ids)
                lengths.append(np.diff(offsets))
                doc_ids.append(batch["doc_id"].to_numpy().astype(_DOC_ID_TYPE))
        offsets = counts_to_offsets(np.concatenate(lengths))
        with _open_atomic_writer(_get_shard_path(folder, shard, "offsets")) as stream:
            stream.write(offsets.astype(_OFFSET_TYPE))
        with _open_atomic_writer(_get_shard_path(folder, shard, "doc_ids")) as stream:
            stream.write(np.concatenate(doc_ids))
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "id_type": [id_type],
                "n_documents": [len(offsets) - 1],
                "n_tokens": offsets[-1:],
            }
        )

    files.make_folder(spark, folder)
    sorted_texts = texts.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    # An unpartitioned window is safe here: there is one row per shard, not per document.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA).withColumns(
        {
            "document_base": F.coalesce(
                F.sum("n_documents").over(preceding_shards), F.lit(0)
            ),
            "token_base": F.coalesce(
                F.sum("n_tokens").over(preceding_shards), F.lit(0)
            ),
        }
    )
    manifest.write.json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its token dtype, counts and totals for all preceding shards."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and 32-bit ``ids``."""
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, offsets, token_ids = open_shard(
                folder, entry["shard"], entry["id_type"]
            )
            offsets = offsets.astype(np.int64)
            for chunk in split_by_size(np.diff(offsets), _IDS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                uint32_ids = token_ids[bounds[0] : bounds[-1]].astype(ID_TYPE)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "start": entry["token_base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary(uint32_ids, bounds - bounds[0]),
                    }
                )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_shard(
    folder: str, shard: int, id_type: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's document ids, offsets and token ids. Does not require a Spark session.

    Files on a mounted file system are memory-mapped; files in a remote store are downloaded.
    """
    dtypes = {"doc_ids": _DOC_ID_TYPE, "offsets": _OFFSET_TYPE, "tokens": id_type}
    doc_ids, offsets, token_ids = (
        np.frombuffer(_read_buffer(_get_shard_path(folder, shard, extension)), dtype)
        for extension, dtype in dtypes.items()
    )
    if len(offsets) != len(doc_ids) + 1 or offsets[-1] != len(token_ids):
        raise ValueError(f"The files of shard {shard} in {folder} do not fit together.")
    return doc_ids, offsets, token_ids


def _get_shard_path(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:06d}.{extension}"


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _read_buffer(location: str) -> pa.Buffer:
    file_system, path = _resolve_path(location)
    with file_system.open_input_file(path) as file:
        return file.read_buffer()


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_path(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)

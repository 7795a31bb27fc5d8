"""Tokenize conversations and build a loss mask over the assistant turns.

Each conversation is rendered in full and encoded once, so its tokens match what a model receives.
The mask is built by binary search of the turn spans in the tokenizer's character offsets.
Role markers are special tokens, so no token spans two turns.
"""

import hashlib
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from pagetide.llm.arrays import chunk_slices, concat_ranges, true_runs
from pagetide.llm.chat_template import ROLE_MARKERS, ChatTemplate, Turn
from pagetide.operators.joins import LookupTable
from pagetide.operators.ordered import running_sum, scan_groups
from pagetide.plans.lineage import stage

_FORMATTED_SCHEMA = """text string, token_ids array<int>, token_starts array<int>, token_ends array<int>,
    loss_mask array<boolean>"""
_DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint, n_loss_tokens bigint"""
_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_loss_tokens",
)

# Added to each turn's text size to account for role markers and row overhead.
_TURN_OVERHEAD_BYTES = 64
_CHUNK_BYTES = 1 << 19
_DIGEST_BATCH_ROWS = 4096


class ChatEncoder:
    """Encodes conversations with a chat template and a tokenizer extended with the role markers.

    The loss mask covers the text of turns in ``loss_roles``. With ``learn_ends``, it also covers
    their end-of-turn markers, so that the model learns when to stop.
    """

    def __init__(
        self,
        tokenizer_path: str,
        role_markers: dict[str, tuple[str, str]] = ROLE_MARKERS,
        loss_roles: Collection[str] = ("assistant",),
        learn_ends: bool = False,
    ):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        special_tokens = [token.content for token in added_tokens if token.special]
        self.template = ChatTemplate(role_markers, special_tokens)
        self.tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in self.template.controls]
        )
        # A post-processor would insert extra tokens and trim whitespace from the offsets.
        self.tokenizer.post_processor = None
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.loss_roles = frozenset(loss_roles)
        self.learn_ends = learn_ends

    def encode(self, turns: list[Turn], opens: bool = True) -> dict:
        """Return the rendered ``text`` with its token IDs, character offsets and loss mask."""
        text, spans = self.template.render(turns, opens)
        encoding = self.tokenizer.encode(text)
        starts, ends = np.array(encoding.offsets, np.int32).reshape(-1, 2).T
        loss_spans = np.array(spans).reshape(-1, 2)[
            [turn.role in self.loss_roles for turn in turns]
        ]
        start_idx = np.searchsorted(ends, loss_spans[:, 0], side="right")
        end_idx = np.searchsorted(
            starts, loss_spans[:, 1], side="right" if self.learn_ends else "left"
        )
        mask = np.zeros(len(starts), bool)
        mask[concat_ranges(start_idx, end_idx - start_idx)] = True
        return {
            "text": text,
            "token_ids": np.array(encoding.ids, np.int32),
            "token_starts": starts,
            "token_ends": ends,
            "loss_mask": mask,
        }


def format_conversations(
    turns: DataFrame, encoder: ChatEncoder, part_bytes: int = 1 << 20
) -> DataFrame:
    """Encode conversations from ``(conv_id, turn, role, text)`` rows, ignoring other columns.

    Returns ``conv_id``, ``part`` and the columns of :meth:`ChatEncoder.encode`. A conversation of
    up to ``part_bytes`` produces one row with part 0. Longer ones are split at turn boundaries and
    encoded in parallel; concatenating the parts in order gives the same tokens as a single pass.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Rows are ordered by turn with nulls last, then by role and text. Duplicate rows
    are kept as separate turns. Empty input produces empty output.
    """

    def encode_part(row: dict) -> dict:
        part_turns = [Turn(turn["role"], turn["text"]) for turn in row["turns"]]
        return encoder.encode(part_turns, opens=row["part"] == 0)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["size"].to_numpy(), _CHUNK_BYTES):
                encoded = list(map(encode_part, batch[chunk].to_pylist()))
                yield _to_keyed_batch(batch[chunk].select(["conv_id", "part"]), encoded)

    turn_struct = F.struct("unnumbered", "turn", "role", "text")
    parts = (
        _assign_parts(turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.sum("size").alias("size"),
        )
    )
    return parts.mapInArrow(
        encode_batches, f"{_conv_id_ddl(parts)}, part bigint, {_FORMATTED_SCHEMA}"
    )


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute digests of formatted conversations for comparison with the source data.

    ``turns_sha256`` hashes the role and text of each rendered turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text of the tokens in the loss mask.
    Parts are decoded in parallel and hashed incrementally to avoid loading whole conversations.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.select(
                ["text", "token_starts", "token_ends", "loss_mask"]
            ).columns
            rows = [_decode_part(template, *row) for row in zip(*columns, strict=True)]
            yield _to_keyed_batch(batch.select(["conv_id", "part"]), rows)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, _DIGEST_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    schema = StructType.fromDDL(f"{_conv_id_ddl(formatted)}, {_DIGEST_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    parts = formatted.drop("token_ids").mapInArrow(
        decode_batches,
        f"{_conv_id_ddl(formatted)}, part bigint, turns binary, loss binary, {counts_ddl}",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(compute_digests, schema)


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``size`` and ``part`` to each turn. Only oversized conversations need a running total."""
    sized_turns = turns.select(
        "conv_id",
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct("conv_id").alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("size", F.octet_length("text").cast("bigint") + _TURN_OVERHEAD_BYTES)
    conv_sizes = sized_turns.groupBy("key").agg(F.sum("size").alias("size"))
    oversized = LookupTable(
        stage(conv_sizes.where(F.col("size") > part_bytes).select("key"))
    )
    unsplit = oversized.join_to(sized_turns, ["key"], "left_anti").withColumn(
        "part", F.lit(0).cast("bigint")
    )
    if not oversized.size:
        return unsplit
    order_by = ["unnumbered", "turn", "role", "text"]
    to_split = oversized.join_to(sized_turns, ["key"], "left_semi")
    to_split = scan_groups(
        to_split, ["conv_id"], order_by, reached=running_sum(F.col("size"))
    )
    part = F.floor((F.col("reached") - F.col("size")) / part_bytes)
    return unsplit.unionByName(to_split.withColumn("part", part).drop("reached"))


def _decode_part(
    template: ChatTemplate, rendered: pa.Scalar, *token_cols: pa.ListScalar
) -> dict:
    text = rendered.as_py()
    starts, ends, mask = (
        column.values.to_numpy(zero_copy_only=False) for column in token_cols
    )
    start_idx, end_idx = true_runs(mask)
    loss_spans = map(slice, starts[start_idx], ends[end_idx - 1])
    loss_text = "".join(template.unescape(text[span]) for span in loss_spans)
    turns = template.parse(text)
    counts = (len(turns), len(loss_text), len(text), len(mask), int(mask.sum()))
    return {
        "turns": "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode(),
        "loss": loss_text.encode(),
        **dict(zip(_COUNT_COLUMNS, counts, strict=True)),
    }


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    totals = Counter()
    for part in parts:
        totals.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, hasher in hashers.items():
            hasher.update(part[name])
    digests = {f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, **totals, **digests}


def _to_keyed_batch(keys: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
    values = pa.RecordBatch.from_pylist(rows)
    return pa.record_batch(
        keys.columns + values.columns, keys.column_names + values.column_names
    )


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"

"""Format conversations for fine-tuning as token ids with a loss mask on assistant replies."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promptaudit.llm.arrays import to_list_array, flatten_lists
from promptaudit.llm.blocks import Columns, apply_arrow_udf
from promptaudit.llm.chat_template import ChatTemplate
from promptaudit.llm.corpus import string_or_empty
from promptaudit.llm.expressions import with_struct_fields
from promptaudit.llm.tokens import LosslessEncoder, get_vocabulary_path
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.scratch import materialize

MAX_TURNS_PER_PART = 512

_MAX_TURN = (1 << 63) - 1
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
_DIGEST_DDL = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint
"""


def load_byte_level_template() -> ChatTemplate:
    """Load the chat template with the 50k byte-level BPE vocabulary from TOKENIZER_DIR."""
    return ChatTemplate(LosslessEncoder(get_vocabulary_path("byte_bpe_50k.tiktoken")))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    learn_to_stop: bool = False,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Tokenize turns into `conv_id`, `part`, `is_whole`, `input_ids`, `loss_mask` and `formatted`.

    Expects `conv_id`, `turn`, `role` and `text`. The loss mask covers assistant replies, plus each
    reply's end token if `learn_to_stop` is set. A conversation produces one row unless its turn
    numbers cross a multiple of `part_turns` or it has more rows than that. It is then split into
    parts that concatenate to the same ids and mask. Each part holds at most `part_turns` input
    rows, regardless of their turn numbers.

    A null text or role is treated as empty, and null turns sort last. Rows with duplicate turn
    numbers are all kept, ordered by role and text. Rows with a null `conv_id` form one conversation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    template_bc = turns.sparkSession.sparkContext.broadcast(template)

    def encode(conversations: pa.Array, add_bos: pa.Array) -> Columns:
        template = template_bc.value
        messages = (
            map(itemgetter("role", "text"), rows) for rows in conversations.to_pylist()
        )
        id_lists = pa.array(
            map(template.assemble, messages, add_bos.to_pylist()), pa.list_(pa.int32())
        )
        ids, offsets = flatten_lists(id_lists)
        return {
            "input_ids": id_lists,
            "loss_mask": to_list_array(template.loss_mask(ids, learn_to_stop), offsets),
            "formatted": [
                template.render(part_ids) for part_ids in np.split(ids, offsets[1:-1])
            ],
        }

    normalized = turns.select(
        col("conv_id").cast("bigint"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    )
    normalized = _assign_parts(normalized, part_turns)
    multipart = (
        normalized.groupBy(col("conv_id").alias("divided_id"))
        .agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"))
        .filter(col("first_part") < col("last_part"))
    )
    parts = (
        normalized.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
        .join(
            broadcast_if_small(multipart),
            col("conv_id").eqNullSafe(col("divided_id")),
            "left",
        )
    )
    is_whole = isnull("first_part")
    is_first_part = is_whole | (col("part") == col("first_part"))
    ddl = "input_ids array<int>, loss_mask array<boolean>, formatted string"
    encoded = inline(array(apply_arrow_udf(encode, ddl, col("turns"), is_first_part)))
    return parts.select("conv_id", "part", is_whole.alias("is_whole"), encoded)


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a `part` number that increases in turn order, with at most `part_turns` rows per part.

    Parts are derived from turn numbers. If duplicate turn numbers make a part too large, the
    conversation is renumbered with a distributed sort, salted to spread even identical rows.
    """
    part = expr(f"turn div {part_turns:d}")
    part_sizes = turns.groupBy(col("conv_id").alias("crowded_id"), part).count()
    skewed_ids = broadcast_if_small(
        part_sizes.filter(col("count") > part_turns).select("crowded_id")
    )
    if not skewed_ids.isEmpty():
        is_skewed = col("conv_id").eqNullSafe(col("crowded_id"))
        row_id = monotonically_increasing_id()
        salted = materialize(
            turns.join(skewed_ids, is_skewed, "left_semi").withColumn("salt", row_id)
        )
        ordered = salted.orderBy("conv_id", "turn", "role", "text", "salt").drop("salt")
        renumbered = materialize(ordered.withColumn("turn", row_id))
        turns = turns.join(skewed_ids, is_skewed, "left_anti").unionByName(renumbered)
    return turns.withColumn("part", part)


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add `turns` and `loss_text`, decoded using only `input_ids` and `loss_mask`."""
    template_bc = formatted.sparkSession.sparkContext.broadcast(template)

    def decode(id_lists: pa.Array, mask_lists: pa.Array) -> Columns:
        (ids, offsets), (masks, _) = flatten_lists(id_lists), flatten_lists(mask_lists)
        ids = np.split(ids, offsets[1:-1])
        masks = np.split(masks, offsets[1:-1])
        return {
            "turns": list(map(template_bc.value.read_turns, ids)),
            "loss_text": list(map(template_bc.value.read_masked, ids, masks)),
        }

    ddl = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_struct_fields(
        formatted, apply_arrow_udf(decode, ddl, col("input_ids"), col("loss_mask"))
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation to verify that formatting is lossless.

    `turns_sha256` hashes role, newline, text, newline for each decoded turn. `loss_chars` and
    `loss_sha256` cover the text selected by the loss mask. Text is shuffled only for multipart
    conversations: hashing is sequential, so their parts stream through one task without buffering.
    """
    lines = transform("turns", lambda t: concat_ws("\n", t.role, t.text, lit("")))
    parts = decode_conversations(formatted, template).select(
        "conv_id",
        "part",
        "is_whole",
        "loss_text",
        array_join(lines, "").alias("transcript"),
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
        size("input_ids").alias("n_tokens"),
    )
    for digest_col, text_col in _DIGEST_SOURCE_COLUMNS.items():
        is_whole = col("is_whole")
        parts = parts.withColumns(
            {
                digest_col: when(is_whole, sha2(text_col, 256)),
                text_col: when(~is_whole, col(text_col)),
            }
        )
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_DDL))

    def aggregate_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _merge_parts(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(aggregate_digests, _DIGEST_DDL)


def _merge_parts(parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {digest_col: hashlib.sha256() for digest_col in _DIGEST_SOURCE_COLUMNS}
    for part in parts:
        if part["is_whole"]:
            return part
        totals = {name: totals[name] + part[name] for name in _COUNT_COLUMNS}
        for digest_col, text_col in _DIGEST_SOURCE_COLUMNS.items():
            hashers[digest_col].update(part[text_col].encode())
    return (
        part
        | totals
        | {digest_col: hasher.hexdigest() for digest_col, hasher in hashers.items()}
    )

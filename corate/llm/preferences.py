"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered and tokenized once, as the prompt. The remaining turns on each
side form a completion, with a loss mask that is 1 for assistant tokens. The split is computed at the turn level with
aggregations and joins, so no conversation has to fit in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corate.llm import corpus
from corate.llm.subwords import SubwordTokenizer
from corate.plans.ranking import rank_within
from corate.plans.scratch import materialize

_SECTIONS = ("prompt", "chosen", "rejected")
_ROWS_PER_CHUNK = 256
_RESULT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "usable": pa.bool_(),
        "n_prompt_turns": pa.int64(),
    }
    | dict.fromkeys(_SECTIONS, pa.string())
    | {f"{section}_ids": pa.list_(pa.int32()) for section in _SECTIONS}
    | {f"{section}_mask": pa.list_(pa.int8()) for section in _SECTIONS[1:]}
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``header``, the text, then ``end_token``, which must be a special token of the tokenizer."""

    header: str = "<|{role}|>\n"
    end_token: str = "<|endoftext|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs by matching two ``conv_id, turn, role, text`` tables on ``conv_id``.

    The prompt ends before the first turn number at which the sides diverge. Returns ``conv_id``, ``part``, ``usable``
    (both completions have a turn by the trained role), ``n_prompt_turns``, and the text and ``_ids`` of ``prompt``,
    ``chosen`` and ``rejected``, plus a ``_mask`` for the last two. Each pair is a single row (part 0) unless it has
    more than ``turns_per_row`` turns, in which case each column continues in further parts. Nothing is truncated.

    Duplicate rows are removed, and distinct rows with the same turn number are ordered by role and text. Null turn
    numbers sort last, null roles become ``unknown``, and null text is treated as empty. Rows with a null ``conv_id``
    are ignored. Identical conversations consist only of a prompt, a conversation missing from one side has no prompt,
    and neither is usable. Special token strings inside a text are encoded as plain text. Empty input returns no rows.
    """
    all_turns = _select_turns(chosen, "chosen").union(
        _select_turns(rejected, "rejected")
    )
    on_both_sides = F.bool_or(F.col("side") == "chosen") & F.bool_or(
        F.col("side") == "rejected"
    )
    turns = materialize(
        all_turns.groupBy("conv_id", "turn", "role", "text").agg(
            on_both_sides.alias("on_both"),
            F.bool_or(F.col("side") == "chosen").alias("is_chosen"),
        )
    )
    turns = turns.withColumn("is_rejected", F.col("on_both") | ~F.col("is_chosen"))
    is_trained_role = F.col("role") == template.trained_role
    last_trained_turns = [
        F.max(F.when(is_trained_role & F.col(side), F.col("turn")))
        for side in ("is_chosen", "is_rejected")
    ]
    divergence_turn = F.min(F.when(~F.col("on_both"), F.col("turn")))
    is_usable = (
        (last_trained_turns[0] >= divergence_turn)
        & (last_trained_turns[1] >= divergence_turn)
    ).eqNullSafe(True)
    divergence_points = materialize(
        turns.groupBy("conv_id").agg(
            divergence_turn.alias("fork"), is_usable.alias("usable")
        )
    )

    ranked = rank_within(turns, ["conv_id"], ["turn", "role", "text"], "rank").join(
        divergence_points, "conv_id"
    )
    in_prompt = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    section_flags = [
        in_prompt,
        ~in_prompt & F.col("is_chosen"),
        ~in_prompt & F.col("is_rejected"),
    ]
    turn_struct = F.struct(
        "rank",
        "role",
        "text",
        *[flag.alias(name) for flag, name in zip(section_flags, _SECTIONS)],
    )
    part = F.floor((F.col("rank") - 1) / turns_per_row).alias("part")
    parts = ranked.groupBy("conv_id", part, "usable").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    render = partial(
        _render_batches, SubwordTokenizer(chosen.sparkSession, tokenizer_file), template
    )
    return parts.mapInArrow(render, from_arrow_schema(_RESULT_SCHEMA))


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        corpus.text_or_empty().alias("text"),
        F.lit(side).alias("side"),
    )


def _render_batches(
    subwords: SubwordTokenizer,
    template: ChatTemplate,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = subwords.encoder.tokenizer
    tokenizer.encode_special_tokens = True
    end_id = tokenizer.token_to_id(template.end_token)
    if end_id is None:
        raise ValueError(f"the tokenizer has no token {template.end_token}")

    def render_row(row: dict) -> dict:
        texts, ids, masks = ({section: [] for section in _SECTIONS} for _ in range(3))
        for turn in row.pop("turns"):
            # Encode the header and text separately so that no token spans the mask boundary.
            header, text = template.header.format(role=turn["role"]), turn["text"]
            header_ids, text_ids = (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    [header, text], add_special_tokens=False
                )
            )
            for section in filter(turn.get, _SECTIONS):
                texts[section].append(header + text + template.end_token)
                ids[section] += header_ids + text_ids + [end_id]
                masks[section] += [0] * len(header_ids) + [
                    int(turn["role"] == template.trained_role)
                ] * (len(text_ids) + 1)
        for section in _SECTIONS:
            row |= {
                section: "".join(texts[section]),
                f"{section}_ids": ids[section],
                f"{section}_mask": masks[section],
            }
        return row | {"n_prompt_turns": len(texts["prompt"])}

    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            rows = batch.slice(start, _ROWS_PER_CHUNK).to_pylist()
            yield pa.RecordBatch.from_pylist(
                list(map(render_row, rows)), _RESULT_SCHEMA
            )

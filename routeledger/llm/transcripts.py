"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Speaker markers are unreliable: speakers can have any name, markers may be missing, and a line such as `Note: ...` or
a quoted `User: ...` only looks like a marker. A hidden Markov model (HMM) combines per-line features with role
transition probabilities, and Viterbi decoding finds the most likely state sequence for the transcript.

A state is a role plus whether the line starts or continues a turn. A line's features are conditionally independent
given its state. The model starts from prior pseudocounts, to which `fit` adds counts from labelled lines. `parse` never
shuffles. A transcript too long for one row can be split into parts, which `parse_parts` decodes as a single sequence.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    transform,
)

from routeledger.llm.batches import with_computed_fields
from routeledger.llm.expressions import sanitize_text, temp_column_name
from routeledger.sources.scratch import materialize

ROLES = ("system", "user", "assistant")

# Common aliases for each role, plus heading words that start a line without naming a speaker.
SPEAKER_ALIASES = {
    "system": ("system", "instructions", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "me",
        "you",
        "q",
        "question",
        "prompter",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "gpt",
        "a",
        "answer",
        "response",
    ),
    "heading": (
        "note",
        "example",
        "warning",
        "tip",
        "step",
        "summary",
        "error",
        "output",
        "input",
    ),
}

_NAME = r"[^\W\d_][\w.'-]{0,23}(?: \w[\w.'-]{0,23})?"
_MARKER = re.compile(
    rf"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?"
    rf"(?:<\|im_start\|>({_NAME})$|<\|({_NAME})\|>|<({_NAME})>|\[({_NAME})\]:?|\*\*({_NAME})(?::\*\*|\*\*:)"
    rf"|#{{1,4}} ({_NAME})(?::|$)|({_NAME}):(?= |$)) ?"
)
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"
_KIND_OF_NAME = {
    name: kind for kind, names in SPEAKER_ALIASES.items() for name in names
}

# Emission pseudocounts per feature value. Columns: each role's turn-start state, then each role's continuation state.
_PRIOR_EMISSION_COUNTS = {
    "speaker": {
        "system": (85, 0, 0, 0.2, 0.2, 0.2),
        "user": (0, 60, 0, 0.3, 0.3, 0.3),
        "assistant": (0, 0, 60, 0.3, 0.3, 0.3),
        "heading": (0, 0, 0, 2, 2, 2),
        "first stranger": (1, 20, 0.3, 0.3, 0.3, 0.3),
        "second stranger": (0, 0.3, 20, 0.3, 0.3, 0.3),
        "later stranger": (0, 2, 2, 1, 1, 1),
        "stray": (0.1, 0.1, 0.1, 3, 3, 3),
        "quoted": (0, 0, 0, 8, 8, 8),
        "none": (8, 0.3, 0.3, 70, 70, 70),
        "none anywhere": (5, 15, 15, 15, 15, 15),
    },
    "place": {
        "after a gap": (60, 60, 60, 10, 10, 15),
        "after a line": (2, 2, 2, 50, 50, 45),
        "no gaps anywhere": (40, 40, 40, 40, 40, 40),
    },
    "length": {
        "empty": (20, 20, 20, 1, 1, 1),
        "short": (30, 45, 30, 50, 55, 45),
        "long": (50, 35, 50, 50, 45, 55),
    },
    "ending": {"question": (2, 40, 8, 2, 25, 6), "other": (98, 60, 92, 98, 75, 94)},
}
_FEATURE_INDEX = {
    pair: row
    for row, pair in enumerate(
        (name, value)
        for name in _PRIOR_EMISSION_COUNTS
        for value in _PRIOR_EMISSION_COUNTS[name]
    )
}

# Transition pseudocounts: one row for each of the six states, then the start state. Zeros forbid a transition.
_PRIOR_TRANSITION_COUNTS = (
    *((1, 45, 4, 50, 0, 0), (0.3, 3, 47, 0, 50, 0), (0.3, 37, 3, 0, 0, 60)) * 2,
    (25, 70, 5, 0, 0, 0),
)
_NUM_STATES = 2 * len(ROLES)

# Log probabilities are quantized to this step so sums are exact and ties do not depend on where a transcript is split.
_LOG_PROB_RESOLUTION = 2.0**-24

_TURNS_SCHEMA = "turns array<struct<role: string, content: string>>"


class Model(NamedTuple):
    """HMM log probabilities: state transitions in `moves` (last row: start state) and feature `emissions` per state."""

    moves: np.ndarray
    emissions: np.ndarray


class _Line(NamedTuple):
    number: int
    marker_length: int
    features: list[int]


class _Context(NamedTuple):
    """Transcript-level context needed to extract the line features of one part."""

    usual_style: int | None
    is_cast: bool
    strangers: list[str]
    has_gaps: bool
    after_gap: bool
    in_fence: bool
    fence_follows: bool


def build_prior_model() -> Model:
    """Build a model from the prior pseudocounts alone, without labelled data."""
    return _model_from_counts(
        np.zeros((_NUM_STATES + 1 + len(_FEATURE_INDEX), _NUM_STATES))
    )


def fit(
    labelled_df: DataFrame, text: str = "text", openings: str = "openings"
) -> Model:
    """Fit a model on all transcripts, whose `openings` list each turn's first `line` (zero-based) and its `role`.

    Turns whose role is null or not in `ROLES` are skipped. Only the aggregated counts are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (_NUM_STATES + 1 + len(_FEATURE_INDEX), _NUM_STATES), np.int64
        )
        for batch in batches:
            for transcript, turns in zip(*batch.columns, strict=True):
                _count_lines(
                    transcript.as_py(),
                    {
                        turn["line"]: turn["role"]
                        for turn in turns.as_py() or ()
                        if turn
                    },
                    counts,
                )
        yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})

    partial_counts = labelled_df.select(
        sanitize_text(text).alias("text"), openings
    ).mapInArrow(count_partition, "cell bigint, count bigint")
    counts = np.zeros((_NUM_STATES + 1 + len(_FEATURE_INDEX), _NUM_STATES))
    for cell, total in partial_counts.groupBy("cell").sum("count").collect():
        counts.flat[cell] = total
    return _model_from_counts(counts)


def parse(
    transcripts: DataFrame, model: Model | None = None, text: str = "text"
) -> DataFrame:
    """Add a `turns` array of `role` and `content` structs. A whitespace-only transcript has no turns.

    Only the markers that start or end a turn and the whitespace around it are removed from the text.
    """
    model = model or build_prior_model()
    return with_computed_fields(
        transcripts,
        sanitize_text(text),
        _TURNS_SCHEMA,
        lambda texts: {
            "turns": [
                _read_turns(transcript, model) for transcript in texts.to_pylist()
            ]
        },
    )


def parse_parts(
    parts: DataFrame,
    model: Model | None = None,
    key: str = "conv_id",
    order: str = "part",
    text: str = "text",
) -> DataFrame:
    """Like `parse`, for transcripts split at line boundaries into rows with one `key` and distinct `order` values.

    Each line is decoded as in the unsplit transcript; a turn that spans parts has a fragment in each. A transcript's
    task gathers only per-part summaries: first speakers, blank lines and code fences, then best state-to-state scores.
    """
    model, parts = model or build_prior_model(), materialize(parts)
    key_col = temp_column_name()
    order_col = temp_column_name()
    metadata_col = temp_column_name()

    def map_parts(df: DataFrame, field_ddl: str, func: Callable) -> DataFrame:
        def process_batch(batch: pa.StructArray) -> dict:
            return {
                field_ddl.split()[0]: [
                    func(row["text"], json.loads(row[metadata_col]))
                    for row in batch.to_pylist()
                ]
            }

        return with_computed_fields(
            df,
            struct(sanitize_text(text).alias("text"), metadata_col),
            field_ddl,
            process_batch,
        )

    def resolve_part_metadata(
        df: DataFrame, summarize: Callable, resolve: Callable[[list], list]
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            group = group.sort_by(order_col)
            metadata = resolve(
                [json.loads(summary) for summary in group[metadata_col].to_pylist()]
            )
            return group.set_column(
                2,
                metadata_col,
                pa.array(map(json.dumps, metadata), group[metadata_col].type),
            )

        summaries = map_parts(
            df, f"{metadata_col} string", lambda *part: json.dumps(summarize(*part))
        )
        summaries = summaries.select(
            col(key).alias(key_col), col(order).alias(order_col), metadata_col
        )
        resolved_df = materialize(
            summaries.groupBy(key_col).applyInArrow(process_group, summaries.schema)
        )
        join_condition = col(key).eqNullSafe(col(key_col)) & col(order).eqNullSafe(
            col(order_col)
        )
        return parts.join(resolved_df, join_condition).drop(key_col, order_col)

    df = resolve_part_metadata(
        parts.withColumn(metadata_col, lit("null")),
        lambda part, _: _summarize_part(part.split("\n")),
        _build_contexts,
    )
    df = resolve_part_metadata(
        df, partial(_score_part_transitions, model), _decode_boundary_states
    )
    return map_parts(
        df, _TURNS_SCHEMA, lambda part, metadata: _read_turns(part, model, *metadata)
    ).drop(metadata_col)


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML. Pipes are stripped from both control tokens in content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            coalesce(turn["content"], lit("")), r"<\|(im_start|im_end)\|>", "<$1>"
        )
        return concat(
            lit(_TURN_START), turn["role"], lit("\n"), content, lit(f"{_TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_chats(
    transcripts: DataFrame, model: Model | None = None, text: str = "text"
) -> DataFrame:
    """Add the `turns` from `parse` and their ChatML rendering as `chat`."""
    return parse(transcripts, model, text).withColumn("chat", render_chatml("turns"))


def _model_from_counts(counts: np.ndarray) -> Model:
    transition_counts = np.where(
        _PRIOR_TRANSITION_COUNTS,
        counts[: _NUM_STATES + 1] + _PRIOR_TRANSITION_COUNTS,
        0,
    )
    emission_counts = (
        counts[_NUM_STATES + 1 :]
        + [_PRIOR_EMISSION_COUNTS[name][value] for name, value in _FEATURE_INDEX]
        + 0.01
    )
    by_feature = np.split(
        emission_counts,
        np.cumsum([len(values) for values in _PRIOR_EMISSION_COUNTS.values()])[:-1],
    )
    probabilities = transition_counts / transition_counts.sum(
        1, keepdims=True
    ), np.vstack([table / table.sum(0) for table in by_feature])
    with np.errstate(divide="ignore"):
        return Model(
            *(
                np.round(np.log(matrix) / _LOG_PROB_RESOLUTION) * _LOG_PROB_RESOLUTION
                for matrix in probabilities
            )
        )


def _find_code_fences(lines: list[str]) -> list[int]:
    return [line_no for line_no, line in enumerate(lines) if line.count("```") % 2]


def _find_markers(lines: list[str]) -> dict[int, re.Match]:
    return {
        line_no: marker
        for line_no, line in enumerate(lines)
        if (marker := _MARKER.match(line.rstrip("\r")))
    }


def _style_and_name(marker: re.Match) -> tuple[int, str]:
    return marker.lastindex, marker[marker.lastindex].lower()


def _lookup_speaker_kind(name: str) -> str | None:
    return _KIND_OF_NAME.get(name.rstrip(" 0123456789"))


def _summarize_part(lines: list[str]) -> tuple[str, int, list[tuple]]:
    """Return a part's abbreviated runs of non-blank (`x`) and blank lines, its code fence count and its marker counts.

    Whether a marker is in a code block also depends on other parts, so each records its position among the local fences.
    """
    nonblank_flags = (
        bool(line.strip()) for line in (lines if lines[-1] else lines[:-1])
    )
    runs = "".join(" x"[is_nonblank] for is_nonblank, _ in groupby(nonblank_flags))
    fences = _find_code_fences(lines)
    marker_counts = Counter()
    for line_no, marker in _find_markers(lines).items():
        fences_before = bisect_left(fences, line_no)
        marker_counts[
            *_style_and_name(marker), fences_before % 2, fences_before < len(fences)
        ] += 1
    return (
        runs[:4] + runs[4:][-1:],
        len(fences),
        [(*key, count) for key, count in marker_counts.items()],
    )


def _build_contexts(outlines: list[tuple]) -> list[_Context]:
    """Build each part's context from the ordered summaries of all parts of a transcript."""
    total_fences = sum(fence_count for _, fence_count, _ in outlines)
    fences_before = 0
    after_gap = True
    speaker_counts = Counter()
    style_scores = Counter()
    boundaries = []
    for runs, fence_count, marker_counts in outlines:
        in_fence = fences_before % 2 == 1
        fence_follows = fences_before + fence_count < total_fences
        boundaries.append((after_gap, in_fence, fence_follows))
        for style, name, is_odd, before_fence, count in marker_counts:
            if is_odd == in_fence or not (before_fence or fence_follows):
                speaker_counts[style, name] += count
        fences_before = fences_before + fence_count
        after_gap = runs.endswith(" ") if runs else after_gap
    for (style, name), count in speaker_counts.items():
        style_scores[style] += count * (
            10
            if _lookup_speaker_kind(name) in ROLES
            else _lookup_speaker_kind(name) is None
        )
    dominant_style = max(style_scores, key=style_scores.get, default=None)
    names = [name for style, name in speaker_counts if style == dominant_style]
    has_both_roles = {"user", "assistant"} <= set(map(_lookup_speaker_kind, names))
    unknown_speakers = [name for name in names if not _lookup_speaker_kind(name)]
    has_gaps = " " in "".join(runs for runs, _, _ in outlines).strip()
    return [
        _Context(
            dominant_style, has_both_roles, unknown_speakers[:2], has_gaps, *boundary
        )
        for boundary in boundaries
    ]


def _extract_features(
    lines: list[str], context_fields: list | None = None
) -> list[_Line]:
    """Extract features for each non-blank line. Without `context_fields`, treat the lines as a complete transcript."""
    context = (
        _Context(*context_fields)
        if context_fields
        else _build_contexts([_summarize_part(lines)])[0]
    )
    nonblank_lines = [line_no for line_no, line in enumerate(lines) if line.strip()]
    fences = (
        [-1] * context.in_fence
        + _find_code_fences(lines)
        + [len(lines)] * context.fence_follows
    )
    fenced_lines = {
        line_no
        for start, end in zip(fences[::2], fences[1::2], strict=False)
        for line_no in range(start + 1, end + 1)
    }
    markers = {
        line_no: marker
        for line_no, marker in _find_markers(lines).items()
        if line_no not in fenced_lines
    }
    speakers = {
        line_no: _classify_speaker(marker, context)
        for line_no, marker in markers.items()
    }
    default_speaker = "none" if context.usual_style else "none anywhere"
    observations = []
    for line_no in nonblank_lines:
        marker_length = markers[line_no].end() if line_no in markers else 0
        content = lines[line_no][marker_length:].strip().removesuffix(_TURN_END)
        after_gap = not lines[line_no - 1].strip() if line_no else context.after_gap
        features = {
            "speaker": (
                "quoted"
                if line_no in fenced_lines
                else speakers.get(line_no, default_speaker)
            ),
            "place": (
                "no gaps anywhere"
                if not context.has_gaps
                else "after a gap" if after_gap else "after a line"
            ),
            "length": (
                "empty" if not content else "short" if len(content) < 80 else "long"
            ),
            "ending": "question" if content.endswith("?") else "other",
        }
        observations.append(
            _Line(
                line_no,
                marker_length,
                [_FEATURE_INDEX[pair] for pair in features.items()],
            )
        )
    return observations


def _classify_speaker(marker: re.Match, context: _Context) -> str:
    """Return a marker's `speaker` feature value. A marker that is not in the transcript's dominant style is `stray`."""
    style, name = _style_and_name(marker)
    if style != context.usual_style or (
        context.is_cast and not _lookup_speaker_kind(name)
    ):
        return "stray"
    unknown_speaker_labels = dict(
        zip(context.strangers, ("first stranger", "second stranger"), strict=False)
    )
    return _lookup_speaker_kind(name) or unknown_speaker_labels.get(
        name, "later stranger"
    )


def _count_lines(
    transcript: str, turn_starts: dict[int, str | None], counts: np.ndarray
) -> None:
    role, prev_state = None, _NUM_STATES
    for line in _extract_features(transcript.split("\n")):
        role = turn_starts.get(line.number, role)
        state = (
            ROLES.index(role) + len(ROLES) * (line.number not in turn_starts)
            if role in ROLES
            else None
        )
        if state is not None:
            counts[_NUM_STATES + 1 :][line.features, state] += 1
            if prev_state is not None:
                counts[prev_state, state] += 1
        prev_state = state


def viterbi_decode(transitions: np.ndarray, emissions: np.ndarray) -> list[int]:
    """Return the most likely state sequence. `emissions` holds per-state log probabilities for one or more lines."""
    best_scores = transitions[-1] + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        path_scores = best_scores[:, None] + transitions[:-1]
        best_scores, backpointers[step] = path_scores.max(0) + emissions[
            step
        ], path_scores.argmax(0)
    states = [int(best_scores.argmax())]
    for predecessors in backpointers[:0:-1]:
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _emission_log_probs(observations: list[_Line], model: Model) -> np.ndarray:
    return model.emissions[[line.features for line in observations]].sum(1)


def _score_part_transitions(
    model: Model, part: str, context: list
) -> tuple[list, list, list]:
    """Return a part's context and its best score for each (previous, final) state pair. The start state comes last.

    Also return ranks for the paths into each final state, matching the tie-breaking order of `viterbi_decode`.
    """
    best_scores = np.where(np.eye(_NUM_STATES + 1), 0, -np.inf)
    ranks = np.indices((_NUM_STATES + 1, _NUM_STATES + 1))[0]
    for line_emissions in _emission_log_probs(
        _extract_features(part.split("\n"), context), model
    ):
        path_scores = best_scores[:, :, None] + model.moves
        best_scores[:, :-1], best_scores[:, -1], backpointers = (
            path_scores.max(1) + line_emissions,
            -np.inf,
            path_scores.argmax(1),
        )
        ranks[:, :-1] = (
            (backpointers * len(ranks) + np.take_along_axis(ranks, backpointers, 1))
            .argsort(0)
            .argsort(0)
        )
    return context, best_scores.tolist(), ranks.tolist()


def _decode_boundary_states(
    crossings: list[tuple[list, list, list]],
) -> list[tuple[list, int, int]]:
    """Run Viterbi decoding with one step per part, returning each part's context, previous state and final state."""
    best_scores = np.append(np.full(_NUM_STATES, -np.inf), 0)
    backpointers = []
    for _, scores, ranks in crossings:
        path_scores = best_scores[:, None] + scores
        best_scores = path_scores.max(0)
        backpointers.append(
            np.where(path_scores == best_scores, ranks, len(ranks)).argmin(0)
        )
    states = [int(best_scores.argmax())]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return [
        (context, *boundary_states)
        for (context, _, _), boundary_states in zip(
            crossings, pairwise(states[::-1]), strict=True
        )
    ]


def _read_turns(
    transcript: str,
    model: Model,
    context: list | None = None,
    prev_state: int = _NUM_STATES,
    final_state: int | None = None,
) -> list[tuple[str, str]]:
    lines = transcript.split("\n")
    if not (observations := _extract_features(lines, context)):
        return []
    emissions = _emission_log_probs(observations, model)
    if final_state is not None:
        emissions[-1, np.arange(_NUM_STATES) != final_state] = -np.inf
    states = viterbi_decode(model.moves[[*range(_NUM_STATES), prev_state]], emissions)
    turn_starts = [
        (line, ROLES[state])
        for line, state in zip(observations, states, strict=True)
        if state < len(ROLES)
    ]
    if states[0] >= len(ROLES):
        turn_starts.insert(
            0,
            (observations[0]._replace(marker_length=0), ROLES[states[0] - len(ROLES)]),
        )
    turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(lines)]
    contents = (
        "\n".join(lines[line.number : end])[line.marker_length :]
        for (line, _), end in zip(turn_starts, turn_ends, strict=True)
    )
    return [
        (role, content.strip().removesuffix(_TURN_END).rstrip())
        for (_, role), content in zip(turn_starts, contents, strict=True)
    ]

"""Format conversations as training texts with a loss mask, and parse them back into turns.

A formatted conversation looks like this, with the loss applied only to assistant reply content::

    <s>[SYS]rules[/SYS][INST]question[/INST][REPLY]answer</s>[ROLE]tool[/ROLE]output[/TURN]

A control string inside a message is escaped with a backslash after its first character, even if it
already has backslashes there. This prevents turn injection and leaves all other text unchanged.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from clicktide.llm.expressions import SPANS_TYPE, prevent_inlining, let
from clicktide.llm.reply_trees import select_best_paths

TRAINED_ROLE = "assistant"

BEGIN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[REPLY]", "</s>"),
}
# Any other role name is written between ROLE and ROLE_END; TURN_END closes its turn.
ROLE = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"

_OPENERS, _CLOSERS = zip(*TURN_DELIMITERS.values())
CONTROL_STRINGS = (BEGIN, *_OPENERS, *_CLOSERS, ROLE, ROLE_END, TURN_END)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top ``branches`` paths of each reply tree, one conversation per path.

    See ``select_best_paths`` for the input schema and edge cases. Returns ``conv_id``, ``branch``,
    ``path_score``, the ``formatted`` text and its ``loss_spans`` (zero-based, end-exclusive code
    point offsets). A null role or text is treated as empty. Empty input produces no rows.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    custom_opener = concat(lit(ROLE), escape(role), lit(ROLE_END))
    opener = coalesce(_map_literal(TURN_DELIMITERS, _OPENERS)[role], custom_opener)
    closer = coalesce(_map_literal(TURN_DELIMITERS, _CLOSERS)[role], lit(TURN_END))
    turn = concat(opener, "body", closer)

    running_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    body_end = len(BEGIN) + F.sum(length(turn)).over(running_window) - length(closer)
    loss_span = when(role == TRAINED_ROLE, struct(col("end") - length("body"), "end"))
    sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))[
        "turn"
    ]
    return (
        select_best_paths(messages, branches)
        .withColumn("body", prevent_inlining(escape(text)))
        .withColumn("end", body_end)
        .groupBy("conv_id", "branch", "path_score")
        .agg(
            concat_ws("", lit(BEGIN), sorted_turns).alias("formatted"),
            sort_array(collect_list(loss_span)).cast(SPANS_TYPE).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""
    opener = (
        f"{_regex_alternation(_OPENERS)}|{re.escape(ROLE)}(.*?){re.escape(ROLE_END)}"
    )
    pattern = lit(f"(?s)({opener})(.*?)(?:{_regex_alternation([*_CLOSERS, TURN_END])})")
    captures = (
        regexp_extract_all(formatted, pattern, group).alias(name)
        for group, name in enumerate(("opener", "role", "body"), 1)
    )

    def decode_turn(turn: Column) -> Column:
        role = coalesce(
            _map_literal(_OPENERS, TURN_DELIMITERS)[turn["opener"]],
            unescape(turn["role"]),
        )
        return struct(role.alias("role"), unescape(turn["body"]).alias("text"))

    return transform(arrays_zip(*captures), decode_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span in ``spans``."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding character so the decoder doesn't strip a leading byte order mark.
        span_bytes = substr(
            utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

    # UTF-32 is fixed-width, so a span can be located without scanning the text from the start.
    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract_span(utf32, s)),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def _control_prefix_pattern(suffix: str) -> str:
    """Build a regex matching a control string's first character (group 1) followed by ``suffix``.

    Also matches control strings that are already escaped with backslashes.
    """
    first_chars = re.escape("".join(sorted({token[0] for token in CONTROL_STRINGS})))
    tail_patterns = (
        rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
        for token in CONTROL_STRINGS
    )
    return f"([{first_chars}])(?={'|'.join(tail_patterns)}){suffix}"


def _regex_alternation(tokens: Iterable[str]) -> str:
    return "|".join(map(re.escape, tokens))


def _map_literal(keys: Iterable[str], values: Iterable[str]) -> Column:
    return map_from_arrays(lit(list(keys)), lit(list(values)))

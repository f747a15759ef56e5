"""Render conversations for training with a declarative template and a loss mask.

A finite-state machine over the roles checks the order of turns. Each turn
becomes three segments: an opening mark, the text, a closing mark. Each segment
says whether the model is trained on it. Marks are made of ``<|`` and ``|>``;
within roles and texts every ``<`` and ``|`` is followed by a backslash, so no
text can contain a mark, and removing those backslashes gives the text back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are trained on, and which role may follow which state."""

    end: str = "end"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: State and role to next state; anything else is an error, which no turn leaves.
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("answered",)


def escaped(text: Column) -> Column:
    """``text`` with a backslash after every ``<`` and ``|``."""
    return F.regexp_replace(text, r"([<|])", r"$1\\")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"([<|])\\", "$1")


def final_state(roles: Column, template: Template) -> Column:
    """The state that the machine reaches over an array of roles."""
    moves = F.create_map(
        *(F.lit(x) for (state, role), after in template.transitions.items() for x in (f"{state}\n{role}", after))
    )
    step = lambda state, role: F.coalesce(F.try_element_at(moves, F.concat_ws("\n", state, role)), F.lit("error"))
    return F.aggregate(roles, F.lit("start"), step)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` from rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``valid`` (the turn order is one the template knows),
    ``formatted`` and ``segments``, an array of ``text`` and ``loss`` whose texts
    joined are ``formatted``. Null roles and texts are written as empty ones.
    Turns that share a number are ordered by role and text, null numbers come
    first, and repeated rows are turns of their own. Conversations out of order
    are formatted too. A conversation is one value, so it must fit one row.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    written = lambda t: F.array(
        segment(F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(CLOSE)), F.lit(False)),
        segment(escaped(t["text"]), t["role"].isin(*template.loss_roles)),
        segment(F.lit(f"{OPEN}{template.end}{CLOSE}"), F.lit(False)),
    )
    state = final_state(F.transform("turns", lambda t: t["role"]), template)
    return gathered.select(
        "conv_id", state.isin(*template.final).alias("valid"), F.flatten(F.transform("turns", written)).alias("segments")
    ).select("conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parsed_turns(formatted: Column) -> Column:
    """Read the turns back from formatted text: an array of ``role`` and ``text``."""
    # Pieces alternate between an opening mark with its text and a closing mark; the first is empty.
    pieces = F.filter(F.split(formatted, r"<\|"), lambda _, i: i % 2 == 1)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substring_index(p, CLOSE, 1)).alias("role"),
            unescaped(F.substring(p, F.locate(CLOSE, p) + len(CLOSE), F.length(p))).alias("text"),
        ),
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from them, to audit a formatting run."""
    turns = parsed_turns(F.col("formatted"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return formatted.select("conv_id", "valid", "formatted", turns.alias("turns"), trained_text(F.col("segments")).alias("trained")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )

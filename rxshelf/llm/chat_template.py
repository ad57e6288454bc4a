"""Declarative chat templates: turn delimiters, loss masking and allowed role transitions."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-role states: the initial state, and the error state entered on an invalid transition.
START = "(start)"
REJECTED = "(rejected)"

ROLE_PLACEHOLDER = "{role}"


@dataclass(frozen=True)
class Turn:
    """A role's delimiters, and whether its text and closing delimiter contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with the output format for each role.

    The state is the role of the most recent turn. `transitions` maps each state, including START,
    to the roles allowed next, and `final_states` lists those in which a conversation is complete.
    `other_turn` formats undeclared roles, substituting the role name for ROLE_PLACEHOLDER.

    Every delimiter begins with one of the `controls`. Within a text, the n-th control string is
    encoded as the `escape` character, n and a semicolon, with 0 for the escape character itself.
    This prevents delimiter injection and keeps escaping reversible. A template that violates these
    rules raises ValueError.
    """

    turns: Mapping[str, Turn]
    other_turn: Turn
    transitions: Mapping[str, Collection[str]]
    final_states: Collection[str]
    controls: Sequence[str]
    escape: str = "\\"

    def __post_init__(self):
        declared = [
            delim
            for turn in self.turns.values()
            for delim in (turn.opening, turn.closing)
        ]
        prefix, _, suffix = self.other_turn.opening.partition(ROLE_PLACEHOLDER)
        delimiters = [*declared, prefix, suffix, self.other_turn.closing]
        if not all(delim.startswith(tuple(self.controls)) for delim in delimiters):
            raise ValueError(
                "marks, and what follows {role}, must begin with a control string"
            )
        openings = [prefix, *(turn.opening for turn in self.turns.values())]
        if sum(a.startswith(b) for a, b in product(openings, repeat=2)) > len(openings):
            raise ValueError("no opening mark may begin with another")
        if len(self.escape) != 1 or any(
            self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape must be one character that no control string holds"
            )
        if not all(
            re.match(r"[^\d;]", token) for token in (self.escape, *self.controls)
        ):
            raise ValueError(
                "neither escape nor control strings may begin with a digit or ';'"
            )
        if any(_can_overlap(a, b) for a, b in product(self.controls, repeat=2)):
            raise ValueError("control strings must not overlap")

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and escape characters in the text."""
        for token, escape_seq in self._codes():
            text = F.replace(text, F.lit(token), F.lit(escape_seq))
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse `escaped` to restore the original text."""
        for token, escape_seq in reversed(self._codes()):
            text = F.replace(text, F.lit(escape_seq), F.lit(token))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from `state` to `role` is allowed."""
        allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= (state == from_state) & role.isin(*next_roles)
        return allowed

    def setting(self, role: Column, field_name: str) -> Column:
        """Look up a field of the role's Turn, falling back to `other_turn`."""
        value = F.lit(getattr(self.other_turn, field_name))
        if field_name == "opening":
            value = F.replace(value, F.lit(ROLE_PLACEHOLDER), self.escaped(role))
        for declared_role, turn in self.turns.items():
            value = F.when(role == declared_role, getattr(turn, field_name)).otherwise(
                value
            )
        return value

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""
        prefix, _, suffix = self.other_turn.opening.partition(ROLE_PLACEHOLDER)
        opening_pattern = "|".join(
            re.escape(turn.opening) for turn in self.turns.values()
        )
        closings = {turn.closing for turn in (*self.turns.values(), self.other_turn)}
        closing_pattern = "|".join(map(re.escape, sorted(closings, reverse=True)))
        fallback_pattern = f"{re.escape(prefix)}(.*?){re.escape(suffix)}"
        pattern = (
            f"(?s)({opening_pattern}|{fallback_pattern})(.*?)(?:{closing_pattern})"
        )
        role_by_opening = F.create_map(
            *(
                F.lit(part)
                for role, turn in self.turns.items()
                for part in (turn.opening, role)
            )
        )

        def parse_turn(turn: Column) -> Column:
            opening, name, text = (
                F.regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            role = F.coalesce(
                F.try_element_at(role_by_opening, opening), self.unescaped(name)
            )
            return F.struct(role.alias("role"), self.unescaped(text).alias("text"))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn
        )

    def _codes(self) -> list[tuple[str, str]]:
        indexed_tokens = enumerate([self.escape, *self.controls])
        return [(token, f"{self.escape}{index};") for index, token in indexed_tokens]


def _can_overlap(first: str, second: str) -> bool:
    """Check whether `second` can start inside an occurrence of `first`."""
    suffixes = (first[start:] for start in range(first == second, len(first)))
    return any(
        suffix.startswith(second) or second.startswith(suffix) for suffix in suffixes
    )


INSTRUCT_TEMPLATE = ChatTemplate(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>\n"),
        "user": Turn("[INST]", "[/INST]\n"),
        "assistant": Turn("<s>", "</s>\n", loss=True),
        "tool": Turn("[TOOL]", "[/TOOL]\n"),
    },
    other_turn=Turn("[ROLE]{role}[TEXT]", "[/ROLE]\n"),
    transitions={
        START: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    },
    final_states=["assistant"],
    controls=(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [TOOL] [/TOOL] [ROLE] [TEXT] [/ROLE]".split()
    ),
)

"""The set of states that a warehouse is built for."""

import re
from dataclasses import dataclass

from chargelens.errors import InvalidScope

STATE_CODE_PATTERN = "[A-Z]{2}"


@dataclass(frozen=True)
class Scope:
    """Sorted state codes. An empty scope covers all states.

    Peer groups span the whole scope, so the same line can score differently under 'FL' and 'FL,GA'.
    """

    states: tuple[str, ...] = ()

    @classmethod
    def of(cls, scope: "Scope | str") -> "Scope":
        """Parse a string such as 'fl, GA', ignoring order, case, surrounding whitespace and duplicates."""
        if isinstance(scope, Scope):
            return scope
        codes = {code.strip() for code in scope.upper().split(",")} - {""}
        if not codes or not all(
            re.fullmatch(STATE_CODE_PATTERN, code) for code in codes
        ):
            raise InvalidScope(
                f"A scope lists two-letter states, like 'FL, GA'; got {scope!r}."
            )
        return cls(tuple(sorted(codes)))

    def joined(self, separator: str) -> str:
        return separator.join(self.states) or "ALL"

    def __str__(self) -> str:
        return self.joined(",")


ALL_STATES = Scope()
DEFAULT_SCOPE = Scope.of("FL, GA")

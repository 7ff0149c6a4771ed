"""Regex rules for detecting secrets in text."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that reports capture ``group`` of ``pattern`` as a secret if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. A finding spans the secret. With ``with_label`` it begins at the
    start of the match instead, so it includes the name the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    with_label: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule does, so that a ledger rescans its content."""
        definition = repr((self.pattern, self.group, self.min_length, self.with_label))
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each finding, in code points."""
        return [(start, end) for start, _, end in self.places(text)]

    def places(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the (start, secret_start, end) offsets of each finding."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret_start, end = match.span(self.group)
            if end - secret_start >= self.min_length:
                yield (
                    match.start() if self.with_label else secret_start
                ), secret_start, end


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 2, 12, with_label=True),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)
# Based on the published formats of PEM private keys, JSON Web Tokens, bearer headers and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----((?:[^-]++|-(?!----))++)-----END",
        1,
        32,
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("bearer", r"Bearer +([\w+/.~=-]+)", 1, 24),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES

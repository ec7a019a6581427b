"""Secret detection rules, written in Java regex syntax."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports a match if its capture `group` has at least `min_length` characters.

    A match that is too short still consumes its input. The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credential formats documented by their issuers.
FORMAT_RULES = (
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,32}-----)?",
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES

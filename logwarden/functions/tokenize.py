"""Pattern-preserving tokenizers for payloads and SQL statements.

The scan: at each position, if an attack pattern matches there (patterns
tried in the order given, the first that matches wins) the pending token is
emitted, then the match; otherwise a delimiter character (' " ; = < >) ends
the pending token and is a token itself, whitespace ends the pending token,
and any other character extends it.

That scan is one regular expression, ``P|[D]|[^\\sD]+?(?=P|[\\sD]|\\z)``,
applied with ``regexp_extract_all``: a JVM-side expression that needs no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwarden.functions.patterns import PY_WS_CHARS

# Markup attack fragments kept whole by the scripting model's tokenizer, in
# matching order.
MARKUP_PATTERNS = [
    r"<script[^>]*?>.*?</script>",
    r"javascript\s*:",
    r"on\w+\s*=",
    r"<img[^>]*?on\w+\s*=\s*[\"'].*?[\"']",
    r"<iframe[^>]*?>.*?</iframe>",
    r"<svg[^>]*?>.*?</svg>",
    r"<a[^>]*?href\s*=\s*[\"']javascript:.*?[\"']",
    r"<object.*?>.*?</object>",
    r"<embed.*?>.*?</embed>",
    r"<form.*?>.*?</form>",
    r"&#[xX]?[0-9a-fA-F]+;",
    r"alert\s*\(.*?\)",
    r"<.*?alert\(.+?\);.*?>",
]

# SQL injection fragments kept whole by the injection model's tokenizer; they
# are tried before the first twelve markup patterns.
INJECTION_PATTERNS = [
    r"1\s*=\s*1\b",
    r"OR\s+1\s*=\s*1\b",
    r"OR\s+'.*?'\s*=\s*'.*?'",
    r"UNION\s+SELECT\b",
    r"\/\*.*?\*\/",
    r"DROP\b\s+.*\bTABLE\b",
]

DELIMITERS = "'\";=<>"


def _python_whitespace(pattern: str) -> str:
    # Python's \s also covers the information separators \x1c-\x1f.
    return pattern.replace(r"\s", f"[{PY_WS_CHARS}]")


def scan_regex(patterns: list[str]) -> str:
    """The single regex performing the tokenizer's scan over ``patterns``.

    Flags: ``d`` so that ``.`` excludes only newline, ``U`` for Unicode
    classes.
    """
    alternation = "|".join(f"(?:{_python_whitespace(p)})" for p in patterns)
    delims = "'\";=<>"
    return (f"(?dU)(?:{alternation})|[{delims}]"
            f"|[^{PY_WS_CHARS}{delims}]+?(?=(?:{alternation})|[{PY_WS_CHARS}{delims}]|\\z)")


MARKUP_SCAN = scan_regex(MARKUP_PATTERNS)
INJECTION_SCAN = scan_regex(INJECTION_PATTERNS + MARKUP_PATTERNS[:12])


def markup_tokens(text: Column) -> Column:
    """Tokens of lower-cased text for the scripting model."""
    return F.regexp_extract_all(F.lower(text), F.lit(MARKUP_SCAN), 0)


def injection_tokens(text: Column) -> Column:
    """Tokens of text in its original case for the injection model."""
    return F.regexp_extract_all(text, F.lit(INJECTION_SCAN), 0)

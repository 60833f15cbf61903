"""Finding and masking credentials in texts."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.llm.automaton import Rule, Scanner

#: Assignments of a password or token, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Lines of base64, with line breaks written out or not.
_KEY_LINES = r"(?:(?:[\x20\x09-\x0D]|\\[nr])*[A-Za-z0-9+/=]{16,})*"
#: Formats that only credentials have: private keys and the prefixed tokens of code hosts and chats. A private
#: key goes on to its END line, or through its lines of base64 if that is missing. Its first line may be gone
#: too; what then gives it away is how the encoded key begins (a length, then the version number).
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", tail=rf"(?:(?:-?[^-])*-----END [A-Z ]*PRIVATE KEY-----|{_KEY_LINES})"),
    Rule("key_body", r"(?:MII[A-Za-z0-9+/]{2}[AQgw]IBA|MHcCAQEE)[A-Za-z0-9+/=]{16,}", tail=_KEY_LINES),
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=24),
)
RULES = BASE_RULES + MORE_RULES

_SPANS = "array<struct<kind string, start int, end int>>"


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(list(rules))


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of each text: kind, start and end (exclusive) in code points, by start, then in rule
    order. A null or empty text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        find = _scanner(rules).find
        return pa.array([[(rules[n].name, a, b) for a, n, b in find(t.as_py())] for t in texts], kind)

    return scan(text)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; secrets that overlap become one.
    A null text stays null, and all other columns stay as they are."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        find = _scanner(rules).find
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for start, _, end in find(text):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            out.append(text if not parts else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return docs.withColumn("text", masked("text"))

"""Find credentials in texts, including those spread over several parts.

Some credentials show by themselves: an assigned password, a cloud access
id, a long hexadecimal key.  Others only mean something together: a user
name, a short pass phrase and a host name are ordinary words until they
stand side by side.  Such weak parts are found too, but reported only when
a complementary part lies close by in the same scope.

A scope is a block of text between blank lines.  Inside it, every part
reaches ``reach`` characters to both sides; parts of complementary roles
whose intervals meet are linked.  The parts of a text are sorted once and
each one is compared with its nearest neighbours only, so a text with very
many parts costs no more than sorting them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from statboard.llm.texts import map_texts, table_at

#: How many characters apart two parts of one credential may stand.
REACH = 200

ASSIGNED = re.compile(
    r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
    r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{16,}")

#: Weak parts: kind, role and pattern.  They count only beside a complementary part.
#: A name may have a prefix, as in DB_USER.  Long values of the names in ``ASSIGNED`` are left to it.
WEAK = (
    ("login", "identifier", re.compile(r"(?<![^\W_])(?i:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[\w.@+-]{3,}")),
    (
        "phrase",
        "secret",
        re.compile(
            r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?![A-Za-z0-9+/_.=-]{12})[^\s\"']{3,}"
            r"|(?i:pwd|secret_?access_?key)[\"']?\x20*[:=]\x20*[\"']?[^\s\"']{3,}"
            r"|(?<![^\W_])(?i:pass|passphrase|credential|auth)[\"']?\x20*[:=]\x20*[\"']?[^\s\"']{6,}"
        ),
    ),
    ("endpoint", "endpoint", re.compile(r"(?<![^\W_])(?:(?:https?|ftp|ssh|jdbc:\w+|postgres|mysql|redis|mongodb)://[^\s\"'<>]+|(?i:host|server|endpoint)[\"']?\x20*[:=]\x20*[\"']?[\w.-]{3,})")),
)
#: The role that each certain kind plays for the weak parts around it.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: role for kind, role, _ in WEAK}
#: What a part needs nearby: a secret needs to know whose or where, the others need a secret.
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}
ORDER = {kind: i for i, kind in enumerate(ROLES)}
#: What tells a secret from a word of prose: an equals sign, quotes, a digit, a symbol or a capital inside.
SECRET_LIKE = re.compile(r"=|[\"']?\x20*:\x20*(?:[\"']|\S*?(?:\d|[^\w\s.,;:!?()-]|[a-z][A-Z]))")

BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def certain_spans(text: str) -> list[Span]:
    """(start, end, kind) of the credentials that show by themselves."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS_ID.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in HEX_KEY.finditer(text)]
    return sorted(found, key=lambda s: (s[0], ORDER[s[2]]))


def _may_count(text: str, span: Span) -> bool:
    """Whether a part can belong to a credential: assigned secrets must not read like prose."""
    start, end, kind = span
    if kind not in ("assign", "phrase"):
        return True
    return SECRET_LIKE.search(text, start, end) is not None


def linked_weak_spans(text: str, certain: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts that have a complementary part within reach in their scope."""
    if ":" not in text and "=" not in text:  # every weak part holds one of them
        return []
    weak = [(*m.span(), kind) for kind, _, pattern in WEAK for m in pattern.finditer(text)]
    weak = [s for s in weak if _may_count(text, s)]
    if not weak:
        return []
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    # For each scope and role: the starts of its parts, and the furthest end up to each of them.
    parts: dict[tuple[int, str], tuple[list[int], list[int]]] = {}
    for start, end, kind in sorted([*(s for s in certain if _may_count(text, s)), *weak]):
        starts, ends = parts.setdefault((bisect_left(breaks, start), ROLES[kind]), ([], []))
        starts.append(start)
        ends.append(max(end, ends[-1]) if ends else end)

    def has_complement(start: int, end: int, kind: str) -> bool:
        scope = bisect_left(breaks, start)
        for role in COMPLEMENTS[ROLES[kind]]:
            starts, ends = parts.get((scope, role), ([], []))
            before = bisect_left(starts, start)
            # What stands inside a link, such as the hash of a commit, says nothing about the link.
            after = bisect_left(starts, end) if kind == "endpoint" else before
            if (before and start - ends[before - 1] <= reach) or (after < len(starts) and starts[after] - end <= reach):
                return True
        return False

    return [s for s in weak if has_complement(*s)]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """The credentials in every text, one row per document.

    Returns the id; ``n_assign``, ``n_access`` and ``n_hex``, how many of
    each certain kind there are; ``base_sha256``, a digest of their spans;
    ``n_linked``, the number of weak parts reported; and ``spans``, all
    spans as ``kind:start:end`` in order of their start, in code points with
    the end exclusive.  A null text counts as empty; repeated rows give
    repeated results.  Texts of any length are searched whole, and other
    columns of ``docs`` play no part, whatever their names.
    """

    def scan(texts: list[bytes | None]):
        rows = []
        for data in texts:
            text = (data or b"").decode()
            certain = certain_spans(text)
            kinds = [s[2] for s in certain]
            weak = linked_weak_spans(text, certain, reach)
            everything = sorted([*certain, *weak], key=lambda s: (s[0], ORDER[s[2]]))
            digest = hashlib.sha256(_joined(certain).encode()).hexdigest()
            rows.append((*map(kinds.count, ("assign", "access", "hex")), digest, len(weak), _joined(everything)))
        return zip(*rows, strict=True) if rows else [[]] * 6

    schema = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, n_linked bigint, spans string"
    return map_texts(docs, [id_col], text_col, schema, scan)


def secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document of the folder."""
    return find_secrets(table_at(spark, folder, "documents"))

"""Text rules as JVM-side column expressions: UUIDs, instants, addresses.

Everything here is a regular expression or a built-in cast, so it stays in
whole-stage code generation instead of calling Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID: 8-4-4-4-12 hexadecimal digits, either case.
# Anchors use \z (end of input): in Java, $ also matches before a final line break.
UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# ISO-8601 forms a lock may record for its last battery check.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"


def _ipv6_pattern() -> str:
    """IPv6 in full or '::'-compressed form, optionally ending in a dotted quad.

    Built from the rule "eight 16-bit groups, or fewer with one '::' standing
    for at least one zero group; a trailing dotted quad counts as two groups".
    """
    h = "[0-9a-fA-F]{1,4}"

    def groups(n: int) -> str:
        if n == 0:
            return ""
        return h if n == 1 else h + f"(:{h}){{{n - 1}}}"

    forms = []
    for tail, width in (("", 8), (IPV4, 6)):
        sep = ":" if tail else ""
        forms.append(f"({h}:){{{width - 1}}}{h}" if not tail else f"({h}:){{{width}}}{tail}")
        for left in range(0, width):
            for right in range(0, width - left):
                lhs = groups(left)
                if tail:
                    rhs = (groups(right) + sep + tail) if right else tail
                else:
                    rhs = groups(right)
                forms.append(f"{lhs}::{rhs}")
    return "(" + "|".join(forms) + ")"


IPV6 = _ipv6_pattern()
SINGLE_ADDRESS_RE = f"^({IPV4}|{IPV6})\\z"


def is_uuid(col: Column) -> Column:
    return col.rlike(UUID_RE)


def is_single_address(col: Column) -> Column:
    """Exactly one IPv4 dotted quad or one IPv6 address: no port, list or spaces."""
    return col.rlike(SINGLE_ADDRESS_RE)


def parse_check_time(col: Column) -> Column:
    """Textual last-check time as a UTC instant, or NULL.

    Accepted after trimming white space: 'YYYY-MM-DD' (midnight UTC) or
    'YYYY-MM-DDTHH:MM:SS' with up to six fraction digits and 'Z' or an
    '+hh:mm'/'-hh:mm' offset. Epoch digits, words, empty text and impossible
    dates give NULL. The zone is always explicit, so the session time zone
    never changes the result.
    """
    text = F.regexp_replace(col, r"^\s+|\s+\z", "")
    as_datetime = F.when(text.rlike(ISO_DATE_RE), F.concat(text, F.lit("T00:00:00Z"))).when(
        text.rlike(ISO_DATETIME_RE), text
    )
    return as_datetime.try_cast("timestamp")

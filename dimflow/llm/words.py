"""Fast splitting of texts into plain words."""

from __future__ import annotations

_SPACES = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z in
    lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACES).split()

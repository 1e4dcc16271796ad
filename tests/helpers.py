import math


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), "" if x is None else x) for x in row)


def same_rows(a, b, rel=1e-6):
    """Order-insensitive comparison of two row lists, floats within a relative tolerance."""
    ra = sorted([tuple(norm(x) for x in r) for r in a], key=lambda r: repr(r))
    rb = sorted([tuple(norm(x) for x in r) for r in b], key=lambda r: repr(r))
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        if not _close(x, y, rel):
            return False
    return True


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    return x == y

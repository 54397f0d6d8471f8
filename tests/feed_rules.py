"""A plain-Python statement of the feed line rules, used as a brute-force check."""

import json

REQUIRED = ["review_id", "reviewerID", "asin", "unixReviewTime"]
KINDS = {"review_id": "integer", "unixReviewTime": "integer", "reviewerID": "string", "asin": "string",
         "reviewerName": "string", "reviewText": "string", "summary": "string", "reviewTime": "string",
         "overall": "number", "helpful": "integer_array"}


def _reject_constant(name):
    raise ValueError(name)


def parse(line):
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def kind_ok(v, kind):
    if kind == "integer":
        return _is_int(v) and -(2 ** 63) <= v < 2 ** 63
    if kind == "string":
        return isinstance(v, str)
    if kind == "number":
        return (_is_int(v) or isinstance(v, float))
    return isinstance(v, list) and all(_is_int(x) and -(2 ** 31) <= x < 2 ** 31 for x in v)


def outcome_before_resend(line):
    obj = parse(line)
    if obj is None:
        return "not_json", None
    if any(obj.get(f) is None for f in REQUIRED):
        return "missing_field", obj
    if any(obj.get(f) is not None and not kind_ok(obj[f], k) for f, k in KINDS.items()):
        return "wrong_type", obj
    rating = obj.get("overall")
    if rating is not None and not (1 <= rating <= 5):
        return "out_of_range", obj
    return None, obj


def outcomes(rows):
    """rows: (file_name, line_no, arrived_at, line) -> {(file_name, line_no): outcome}."""
    seen, result = set(), {}
    for file_name, line_no, arrived_at, line in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        reason, _ = outcome_before_resend(line)
        if reason is None:
            reason = "resend" if line in seen else "valid"
            seen.add(line)
        result[(file_name, line_no)] = reason
    return result

"""Plain-Python statement of the tweet line rules, used as a brute-force check.

Each function reads one raw line with the standard ``json`` module and applies the
validity rules directly, independently of the Spark expressions under test.
"""

from __future__ import annotations

import json
import re

_DIGITS = re.compile(r"-?[0-9]+\Z")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def load_object(line):
    """The parsed JSON object, or None when the line is not exactly one JSON object."""
    try:
        value = json.loads(line)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def as_integer(value):
    """A 64-bit integer from a bare JSON integer or a quoted string of digits."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        n = value
    elif isinstance(value, str) and _DIGITS.match(value):
        n = int(value)
    else:
        return None
    return n if _LONG_MIN <= n <= _LONG_MAX else None


def as_string(value):
    return value if isinstance(value, str) else None


def fields(line):
    """The flattened fields of a line, as a dict, plus is_object."""
    obj = load_object(line)
    out = dict(
        is_object=obj is not None,
        tweet_id=None, text=None, user_id=None, user_name=None, followers_count=None,
        language=None, timestamp_ms=None, has_retweet_key=False,
        retweeted_tweet_id=None, retweeted_user_id=None,
    )
    if obj is None:
        return out
    user = obj.get("user")
    user = user if isinstance(user, dict) else {}
    rs = obj.get("retweeted_status")
    rs_obj = rs if isinstance(rs, dict) else {}
    rs_user = rs_obj.get("user") if isinstance(rs_obj.get("user"), dict) else {}
    out.update(
        tweet_id=as_integer(obj.get("id")),
        text=as_string(obj.get("text")),
        user_id=as_integer(user.get("id")),
        user_name=as_string(user.get("name")),
        followers_count=as_integer(user.get("followers_count")),
        language=as_string(obj.get("lang")),
        timestamp_ms=as_integer(obj.get("timestamp_ms")),
        has_retweet_key="retweeted_status" in obj,
        retweeted_tweet_id=as_integer(rs_obj.get("id")),
        retweeted_user_id=as_integer(rs_user.get("id")),
    )
    return out


BASIC = ["tweet_id", "text", "user_id", "user_name", "language", "timestamp_ms"]


def valid_basic(f):
    return f["is_object"] and all(f[k] is not None for k in BASIC)


def retweet_ok(f):
    return (not f["has_retweet_key"]) or (
        f["retweeted_tweet_id"] is not None and f["retweeted_user_id"] is not None
    )


def valid_extended(f):
    return valid_basic(f) and f["followers_count"] is not None and retweet_ok(f)


def reason(f):
    if not f["is_object"]:
        return "not_object"
    if any(f[k] is None for k in BASIC + ["followers_count"]):
        return "missing_field"
    if not retweet_ok(f):
        return "bad_retweet"
    return None

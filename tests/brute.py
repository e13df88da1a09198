"""Plain-Python versions of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import re

WHITESPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
    chr(c) for c in range(0x2000, 0x200B) if c != 0x2007
}
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def blank(s) -> bool:
    return s is None or all(ch in WHITESPACE for ch in s)


def lenient_double(s) -> float:
    if s is None:
        return 0.0
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))", t):
        return 0.0
    return float(re.sub(r"[fFdD]$", "", t))


def geohash(lat: float, lon: float, precision: int = 8) -> str:
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(bits) < precision * 5:
        if even:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
        even = not even
    for i in range(0, len(bits), 5):
        out.append(ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)])
    return "".join(out)


def in_bounds(lon: float, lat: float) -> bool:
    return 73 <= lon <= 135 and 3 <= lat <= 54


def parse_reply(body: str):
    """(ok, pois, areas) by the usable-reply rule."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return False, None, None
    if not isinstance(doc, dict):
        return False, None, None
    status = doc.get("status")
    if isinstance(status, bool) or status is None:
        return False, None, None
    if isinstance(status, int):
        status_ok = status != 0
    elif isinstance(status, str):
        status_ok = bool(re.fullmatch(r"[+-]?[0-9]+", status)) and int(status) != 0
    else:
        status_ok = False
    regeo = doc.get("regeocode")
    if not (status_ok and isinstance(regeo, dict) and len(regeo) > 0):
        return False, None, None
    raw_pois = regeo.get("pois")
    pois = []
    if isinstance(raw_pois, list):
        for p in raw_pois:
            if isinstance(p, dict):
                ba, ty = p.get("businessarea"), p.get("type")
                pois.append((ba if isinstance(ba, str) else None, ty if isinstance(ty, str) else None))
    comp = regeo.get("addressComponent")
    areas = []
    if isinstance(comp, dict) and isinstance(comp.get("businessAreas"), list):
        for a in comp["businessAreas"]:
            if isinstance(a, dict) and isinstance(a.get("name"), str):
                areas.append(a["name"])
    return True, pois, areas


ID_KINDS = [("imei", "IM", "IM"), ("mac", "MA", "MC"), ("openudid", "OP", "OD"), ("androidid", "AN", "AD"), ("idfa", "ID", "ID")]


def user_ids(row: dict, own: bool = False) -> list[str]:
    """All ids of a log row in order; ``own`` gives them the prefixes of the primary id."""
    found = []
    for form, mark in (("", ""), ("md5", "M"), ("sha1", "S")):
        for column, primary, prefix in ID_KINDS:
            value = row[column + form]
            if not blank(value):
                found.append(f"{primary if own else prefix}{mark}: {value}")
    return found


def row_tags(row: dict, names: dict, stops: set, areas: dict) -> list[str]:
    """Every built-in tag of a log row; ``names`` by app id and ``areas`` by cell."""
    tags = []
    if row["adspacetype"] > 0:
        tags.append("LC%02d" % row["adspacetype"])
    for prefix, column in (("LN", "adspacetypename"), ("ZP", "provincename"), ("ZC", "cityname")):
        if not blank(row[column]):
            tags.append(prefix + row[column])
    if not blank(row["appname"]):
        tags.append("APP" + row["appname"])
    elif not blank(row["appid"]):
        tags.append("APP" + names.get(row["appid"], "其他"))
    if row["adplatformproviderid"] >= 100000:
        tags.append(f"CN{row['adplatformproviderid']}")
    tags.append(" D0001000" + {1: "1", 2: "2", 3: "3"}.get(row["client"], "4"))
    tags.append(" D0002000" + {"WIFI": "1", "4G": "2", "3G": "3", "2G": "4"}.get(row["networkmannername"], "5"))
    tags.append(" D0003000" + {"移动": "1", "联通": "2", "电信": "3"}.get(row["ispname"], "4"))
    tags += ["K" + w for w in row["keywords"].split("|") if 3 <= len(w.encode("utf-16-be")) // 2 <= 8 and w not in stops]
    long, lat = lenient_double(row["long"]), lenient_double(row["lat"])
    return tags + (areas.get(geohash(lat, long), []) if in_bounds(long, lat) else [])

"""Plain-Python statement of the fetch-side rules, used as a brute-force check."""

import json
from collections import defaultdict
from xml.etree import ElementTree

KEYWORDS = ["hantavirus", "hanta", "andes virus", "andes strain", "hcps", "hps", "hondius", "hantaviral",
            "sin nombre", "hantaan", "seoul virus"]
DATASET = "https://open-data.example.gov/resource/hx7q-2mfd"
LIMITS = {"primary": 1000, "fallback": 50, "probe": 5}


def on_topic(text):
    low = (text or "").lower()
    return any(k in low for k in KEYWORDS)


def loads(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def canon(v):
    """Parsed JSON value in a comparable text form."""
    return json.dumps(v, sort_keys=True)


def distinct(responses):
    seen, out = set(), []
    for r in responses:
        k = (r["run_ts"], r["fetch_seq"], r["attempt"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def fetches(responses):
    by = defaultdict(list)
    for r in distinct(responses):
        by[(r["run_ts"], r["fetch_seq"])].append(r)
    return {k: sorted(v, key=lambda r: r["attempt"]) for k, v in by.items()}


def rss(body):
    if body is None:
        return None
    try:
        root = ElementTree.fromstring(body.encode("utf-8"))
    except ElementTree.ParseError:
        return None
    if root.tag != "rss" or root.find("channel") is None:
        return None
    out = []
    for it in root.find("channel").findall("item"):
        def t(tag):
            el = it.find(tag)
            return None if el is None else "".join(el.itertext())
        out.append({"title": t("title"), "description": t("description") or "", "link": t("link") or "",
                    "pub": t("pubDate") or ""})
    return out


def rss_rows(responses):
    out = []
    for (run, seq), atts in fetches([r for r in responses if r["source"] == "WHO_RSS"]).items():
        items = rss(atts[-1]["body"]) or []
        for i, it in enumerate(items):
            title = it["title"] or ""
            if on_topic(title) or on_topic(it["description"]):
                out.append((run, seq, i, title, it["description"][:600], it["link"], it["pub"],
                            "Andes" if "andes" in (title + it["description"]).lower() else "Unknown"))
    return out


def api_selection(responses):
    """{run_ts: (role, fetch_seq, [records])} following the fallback rules."""
    runs = defaultdict(dict)
    for (run, seq), atts in fetches([r for r in responses if r["source"] == "CDC_API"]).items():
        last = atts[-1]
        role = last["role"]
        if role not in runs[run] or seq < runs[run][role]["fetch_seq"]:
            runs[run][role] = last
    out = {}
    for run, roles in runs.items():
        p, f = roles.get("primary"), roles.get("fallback")
        if p is None or p["error"] is not None:
            continue
        use = None
        if p["status"] == 200:
            ok, v = loads(p["body"])
            if not ok or not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
                continue
            if v:
                out[run] = ("primary", p["fetch_seq"], v[:1000])
                continue
        use = "fallback"
        if use and f is not None and f["error"] is None and f["status"] == 200:
            ok, v = loads(f["body"])
            if ok and isinstance(v, list) and all(isinstance(e, dict) for e in v):
                recs = [e for e in v[:50] if on_topic(json.dumps(e))]
                out[run] = ("fallback", f["fetch_seq"], recs)
    return out


def title_part(rec, key):
    if key not in rec:
        return "?"
    v = rec[key]
    if v is None:
        return "None"
    return v if isinstance(v, str) else json.dumps(v)


def text_or_none(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def api_rows(responses):
    out = []
    for run, (role, seq, recs) in api_selection(responses).items():
        for i, rec in enumerate(recs):
            title = "CDC | " + " | ".join(title_part(rec, k) for k in ("disease", "state", "start_date"))
            out.append((run, role, i, title, canon(rec), f"{DATASET}#{i}", text_or_none(rec.get("data_as_of")),
                        text_or_none(rec.get("state"))))
    return out


def first_n(responses):
    out = []
    for r in distinct(responses):
        if r["status"] != 200 or r["error"] is not None:
            continue
        ok, v = loads(r["body"])
        if ok and isinstance(v, list):
            for i, e in enumerate(v[:LIMITS.get(r["role"], len(v))]):
                out.append((r["run_ts"], r["fetch_seq"], r["attempt"], r["role"], i, canon(e)))
    return out


def field_filter(responses, contains="HANTA"):
    out = []
    for r in distinct(responses):
        if r["source"] != "CDC_API" or r["status"] != 200 or r["error"] is not None:
            continue
        ok, v = loads(r["body"])
        if ok and isinstance(v, list):
            for i, e in enumerate(v):
                g = e.get("group") if isinstance(e, dict) else None
                if isinstance(g, str) and contains.upper() in g.upper():
                    out.append((r["run_ts"], r["fetch_seq"], i, g, text_or_none(e.get("disease"))))
    return out


def json_shape(responses):
    out = []
    for r in distinct(responses):
        if r["source"] not in ("CDC_API", "DIAG_JSON"):
            continue
        n, keys = None, []
        if r["error"] is not None:
            verdict = "error"
        elif r["status"] != 200:
            verdict = "failed"
        else:
            ok, v = loads(r["body"])
            if not ok:
                verdict = "error"
            elif isinstance(v, list):
                verdict, n = "array", len(v)
                keys = list(v[0].keys())[:6] if v and isinstance(v[0], dict) else []
            elif isinstance(v, dict):
                verdict, keys = "object", list(v.keys())
            else:
                verdict = "unexpected"
        out.append((r["run_ts"], r["fetch_seq"], r["attempt"], r["url"], r["status"], verdict, n, tuple(keys)))
    return out


def feed_health(responses):
    out = []
    for (run, seq), atts in fetches([r for r in responses if r["source"] in ("WHO_RSS", "DIAG_RSS")]).items():
        first = next((a["status"] for a in atts if a["attempt"] == 1), None)
        retry = next((a["status"] for a in atts if a["attempt"] == 2), None)
        last = atts[-1]
        n, titles = None, ()
        if last["error"] is not None:
            verdict = "error"
        elif last["status"] != 200:
            verdict = "failed"
        else:
            items = rss(last["body"])
            n = len(items) if items is not None else 0
            verdict = "ok" if n > 0 else "empty"
            titles = tuple(("NO TITLE" if it["title"] is None else it["title"][:80]) for it in (items or [])[:3])
        out.append((run, seq, atts[0]["url"], first, retry, verdict, n, titles))
    return out

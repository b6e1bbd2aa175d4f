"""A plain-Python model of the fleet rules, row by row, used as a brute-force check.

It is written straight from the rules (standard ``re`` and ``unicodedata``), shares no code
with the Spark implementation, and is only fit for small inputs.
"""

from __future__ import annotations

import re
import unicodedata

SOURCE = ["uf", "municipio", "marca_modelo", "ano_fabricacao_veiculo_crv", "qtd_veiculos", "obs"]
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(E[+-]?[0-9]+)?$")


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def norm(s):
    if s is None:
        return None
    return fold(s.strip().upper())


def parse(s, lo, hi):
    s = norm(s)
    if s is None or not NUMBER.match(s):
        return None
    if re.match(r"^[+-]?[0-9]+$", s):
        v = int(s)
    else:
        f = float(s)
        if f != f or f in (float("inf"), float("-inf")) or f != int(f):
            return None
        v = int(f)
    return v if lo <= v <= hi else None


def parse_year(s):
    return parse(s, -(2**31), 2**31 - 1)


def parse_count(s):
    return parse(s, -(2**63), 2**63 - 1)


def classify(label, rules):
    """rules: list of (order, pattern, maker); the highest matching order wins."""
    best = None
    for order, pattern, maker in sorted(rules):
        if re.search(r"\b" + pattern + r"\b", label):
            best = maker
    return best


def residual(label, maker):
    out = re.sub(r"\b" + re.escape(maker) + r"\b", "", label).replace("/", " ").strip()
    return re.sub(r"\s+", " ", out)


def silver(lines, dim_uf, rules, year):
    """lines: dicts with the six source fields; dim_uf: (original, canonical, active)."""
    active = {o: c for o, c, a in dim_uf if a is True}
    out = []
    for line in lines:
        if all(line[c] is None for c in SOURCE):
            continue
        label = norm(line["marca_modelo"])
        if label is None:
            continue
        maker = classify(label, rules)
        if maker is None:
            continue
        made = parse_year(line["ano_fabricacao_veiculo_crv"])
        out.append(
            (
                active.get(norm(line["uf"])),
                norm(line["municipio"]),
                maker,
                residual(label, maker),
                made,
                parse_count(line["qtd_veiculos"]),
                None if made is None else year - made,
            )
        )
    return out


def state_profile(rows):
    acc = {}
    for uf, _m, _mk, _mo, _y, q, age in rows:
        if uf is None:
            continue
        t, w = acc.get(uf, (0, 0))
        acc[uf] = (t + (q or 0), w + (age * q if age is not None and q is not None else 0))
    return {uf: (t, (w / t) if t else None) for uf, (t, w) in acc.items()}


def pareto(rows):
    totals = {}
    for r in rows:
        totals[r[3]] = totals.get(r[3], 0) + (r[5] or 0)
    g = sum(totals.values())
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    out, run = [], 0
    for i, (model, t) in enumerate(ranked, start=1):
        run += t
        out.append((model, t, i, run / g if g else None))
    return out


# --- payloads ---------------------------------------------------------------------------------

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
RENAMES = {
    "UF": "uf",
    "MUNICIPIO": "municipio",
    "MARCA_MODELO": "marca_modelo",
    "ANO_FABRICACAO_VEICULO_CRV": "ano_fabricacao",
    "QTD_VEICULOS": "quantidade_veiculos",
}
REQUIRED = ["ano_fabricacao", "marca_modelo", "municipio", "quantidade_veiculos", "uf"]


def payload_lines(data):
    import io
    import zipfile

    if data[:4] == b"PK\x03\x04":
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            data = z.read(z.namelist()[0])
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    if text.startswith("\ufeff"):
        text = text[1:]
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def canonical(raw):
    bronze = raw.strip().lower().replace(" ", "_")
    name = fold(bronze.upper()).replace(".", "")
    return RENAMES.get(name, name)


def scan_payload(data):
    """(header names, rows of the five columns, field counts, missing, rejected)."""
    lines = payload_lines(data)
    if not lines:
        return [], [], [], list(REQUIRED), True
    header = lines[0].split(";")
    names = [canonical(h) for h in header]
    pos = {c: names.index(c) for c in REQUIRED if c in names}
    rows, counts = [], []
    for i, line in enumerate(lines[1:], start=1):
        fields = line.split(";")
        counts.append((i, len(fields)))
        cells = {}
        for c in REQUIRED:
            v = fields[pos[c]] if c in pos and pos[c] < len(fields) else None
            cells[c] = None if v is None or v in NULL_TOKENS else v
        rows.append((i, cells))
    missing = [c for c in REQUIRED if c not in pos or all(r[c] is None for _, r in rows)]
    long_line = any(n > len(header) for _, n in counts)
    return header, rows, counts, missing, long_line or bool(missing)

"""A plain-Python, row-by-row statement of how delivered invoice files become
cleaned lines and warehouse keys.  Tests compare the Spark jobs with it on
small tables; it is deliberately simple, not fast."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

WS = re.compile(r"[\s\x1c-\x1f]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DIGITS_DOTS = re.compile(r"([0-9]+\.?[0-9]*|\.[0-9]+)")
SECTION_COLUMNS = [
    ("vendor_name", "vendor", "name"), ("vendor_address", "vendor", "address"),
    ("vendor_gstin", "vendor", "gstin"), ("buyer_name", "buyer", "name"),
    ("buyer_address", "buyer", "address"), ("buyer_email", "buyer", "email"),
    ("buyer_phone", "buyer", "phone"), ("buyer_website", "buyer", "website"),
    ("totals_subtotal", "totals", "subtotal"), ("totals_discount", "totals", "discount"),
    ("totals_taxes", "totals", "taxes"), ("totals_total_amount", "totals", "total_amount"),
    ("bank_name", "bank_info", "name"), ("bank_address", "bank_info", "address"),
    ("bank_city", "bank_info", "city"), ("bank_state", "bank_info", "state"),
    ("bank_zip", "bank_info", "zip"), ("bank_country", "bank_info", "country"),
]
WS_COLUMNS = {"invoice_id", "vendor_name", "vendor_address", "buyer_name", "buyer_address",
              "buyer_email", "buyer_phone", "buyer_website", "description", "notes", "terms",
              "bank_name", "bank_address", "bank_city", "bank_state", "bank_country"}
NUM_COLUMNS = {"totals_subtotal", "totals_discount", "totals_taxes", "totals_total_amount",
               "quantity", "unit_price", "amount"}


def _no_constants(name):
    raise ValueError(name)


def parse_object(body):
    if body is None or not re.match(r"[ \t\r\n]*\{", body):
        return None
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return repr(v)


def money_text(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return repr(float(sum(x for x in v.values()
                              if isinstance(x, (int, float)) and not isinstance(x, bool))))
    return strip_ws(as_text(v).replace("$", "").replace(",", ""))


def strip_ws(s):
    return re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", s)


def coerce(text):
    if text is None:
        return None
    if DECIMAL.fullmatch(text):
        value = abs(float(text))
    else:
        kept = re.sub(r"[^0-9.]", "", text)
        value = float(kept) if DIGITS_DOTS.fullmatch(kept) else None
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    return value


def parse_date(text):
    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", text):
            return dt.datetime.strptime(text, "%d-%b-%Y").date()
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
    except ValueError:
        return None
    return None


def latest_bodies(tables_dir):
    con = duckdb.connect()
    rows = con.sql(f"SELECT file_name, received_at, body FROM "
                   f"read_parquet('{tables_dir}/invoice_docs.parquet')").fetchall()
    best = {}
    for name, at, body in rows:
        key = (at, body if body is not None else "")
        if name not in best or key > best[name][0]:
            best[name] = (key, body)
    return {name: body for name, (_, body) in best.items()}


def clean_lines(tables_dir):
    """Cleaned flat lines keyed by (file_name, line_pos), as dicts."""
    out = []
    for name, body in latest_bodies(tables_dir).items():
        doc = parse_object(body)
        if doc is None:
            continue
        items = doc.get("line_items")
        if not isinstance(items, list):
            continue
        sections = {s: (doc.get(s) if isinstance(doc.get(s), dict) else None)
                    for s in ("vendor", "buyer", "totals", "bank_info")}
        header = {"file_name": name, "invoice_id": as_text(doc.get("id")),
                  "invoice_number": as_text(doc.get("invoice_number")),
                  "invoice_date": as_text(doc.get("invoice_date")),
                  "due_date": as_text(doc.get("due_date")),
                  "notes": as_text(doc.get("notes")), "terms": as_text(doc.get("terms"))}
        for col, section, key in SECTION_COLUMNS:
            sec = sections[section]
            raw = None if sec is None else sec.get(key)
            header[col] = money_text(raw) if col in NUM_COLUMNS else as_text(raw)
        for pos, item in enumerate(items):
            item = item if isinstance(item, dict) else {}
            row = dict(header, line_pos=pos, line_item_id=as_text(item.get("id")),
                       description=as_text(item.get("description")),
                       quantity=money_text(item.get("quantity")),
                       unit_price=money_text(item.get("unit_price")),
                       amount=money_text(item.get("amount")))
            for c in list(row):
                if c in WS_COLUMNS and row[c] is not None:
                    row[c] = WS.sub(" ", row[c]).strip(" ")
                if c in NUM_COLUMNS:
                    row[c] = coerce(row[c])
            row["invoice_date"] = parse_date(row["invoice_date"])
            row["due_date"] = parse_date(row["due_date"])
            for c, v in row.items():
                if v == "":
                    row[c] = None
            out.append(row)
    return out


def warehouse_keys(rows):
    """Per (file_name, line_pos): line, invoice, vendor and customer keys in
    first-seen order, and the sizes of the four tables."""
    rows = sorted(rows, key=lambda r: (r["file_name"], r["line_pos"]))
    vendors, customers, invoices = {}, {}, {}
    keys = {}
    for i, r in enumerate(rows, start=1):
        v = vendors.setdefault(r["vendor_name"], len(vendors) + 1)
        c = customers.setdefault((r["buyer_name"], r["buyer_address"]), len(customers) + 1)
        n = invoices.setdefault(r["invoice_number"], len(invoices) + 1)
        keys[(r["file_name"], r["line_pos"])] = (i, n, v, c)
    return keys, {"vendors": len(vendors), "customers": len(customers),
                  "invoices": len(invoices), "line_items": len(rows)}

"""In-memory, pure-Python reference implementation of the archive-to-Gold pipeline."""

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict


def infer_category(file_path):
    name = file_path.lower()
    if "/" in name or not name.endswith(".zip"):
        return None
    return next(
        (category for category in ("socio", "empresas") if category in name), None
    )


def read_delivery_archives(landing_files):
    """Return the delivery archives, each with its ``category`` and ``lines`` (None if corrupt)."""
    archives = []
    for file in landing_files:
        if category := infer_category(file["file_path"]):
            members = read_zip_members(file["file_bytes"], limit=1)
            lines = members and split_lines(members[0][1].decode(errors="replace"))
            archives.append(file | {"category": category, "lines": lines})
    return archives


def read_zip_members(content, limit=None):
    """Return (name, content) for the first ``limit`` file members, or None if any is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [entry for entry in archive.infolist() if not entry.is_dir()]
        return [(entry.filename, archive.read(entry)) for entry in entries[:limit]]
    except (zipfile.BadZipFile, zlib.error):
        return None


def split_lines(text):
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def split_fields(line, num_fields):
    fields = next(csv.reader([line], delimiter=";"))
    return [field or None for field in (fields + [""] * num_fields)[:num_fields]]


def parse_integer(field):
    is_integer = (
        field and re.fullmatch("[+-]?[0-9]+", field) and -(2**31) <= int(field) < 2**31
    )
    return int(field) if is_integer else None


def extract_record_lines(archives, category):
    """Return the lines of a category's valid archives, skipping headers and blank lines."""
    bodies = [
        a["lines"][1:] for a in archives if a["category"] == category and a["lines"]
    ]
    return [line for body in bodies for line in body if line.strip(" ")]


def gold_of(company_rows, partner_rows):
    """Build Gold from rows that start with the join key and end with the size code or role."""
    sizes_by_cnpj = defaultdict(list)
    roles_by_cnpj = defaultdict(list)
    for cnpj, *_, size in company_rows:
        sizes_by_cnpj[cnpj].append(size)
    sizes_by_cnpj.pop(None, None)
    for cnpj, *_, role in partner_rows:
        roles_by_cnpj[cnpj].append(role)
    return [
        (cnpj, len(roles), "foreign" in roles, size == "03" and len(roles) > 1)
        for cnpj, roles in roles_by_cnpj.items()
        for size in sizes_by_cnpj[cnpj] or [None]
    ]


def build_gold_from_lines(company_lines, partner_lines):
    company_rows = [split_fields(line, 6) for line in company_lines]
    return gold_of(company_rows, [split_fields(line, 5) for line in partner_lines])

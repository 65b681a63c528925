"""Test that audit copies are compressed and match the uncompressed CSV content. The exports are synthetic."""

import gzip
from datetime import date

from tests.test_refresh import EXPORTS, write_exports
from tillhouse.cli import _parser
from tillhouse.jobs import refresh


def test_audit_copies_are_gzipped_unless_plain_audit_is_set(spark, tmp_path):
    write_exports(
        tmp_path, orders=EXPORTS["orders.csv"] + "o10" + ",surplus" * 20 + "\n"
    )
    tables = refresh.full_refresh(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", date(2024, 1, 2)
    )
    assert tables["orders_clean"].count() > 0

    def read_audit_lines(suffix, decompress):
        part_files = list(tmp_path.glob("out/audit/*/part-*"))
        assert {part.suffix for part in part_files} == {suffix}
        files = [
            (part.parent.stem, decompress(part.read_bytes()).splitlines())
            for part in part_files
        ]
        headers = {(name, lines[0]) for name, lines in files}
        return headers, sorted(
            (name, line) for name, lines in files for line in lines[1:]
        )

    headers, records = read_audit_lines(".gz", gzip.decompress)
    assert sorted(name for name, _ in headers) == [
        "customers_clean",
        "orders_clean",
        "products_clean",
    ]

    args = _parser().parse_args(
        ["clean", f"--input={tmp_path}/in", f"--output={tmp_path}/out", "--plain-audit"]
    )
    args.command(spark, args)
    assert read_audit_lines(".csv", bytes) == (headers, records)

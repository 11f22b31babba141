"""Tests for ingesting CSV and JSON exports. All file content is synthetic."""

import csv
import gzip
import json
import math
import random
from functools import partial

import pytest

from millrace.errors import SourceError
from millrace.plans.shipping.ingest import (
    ingest_customers,
    ingest_shipments,
    ingest_unnumbered_shipments,
)
from millrace.session import using_settings
from millrace.sources.csv_files import read_written_csv, write_csv
from millrace.sources.schemas import TABLE_SCHEMAS
from tests.odd_tables import TEXTS, make_edge_case_rows
from tests.support import make_df, collect_sorted

HEADER = ",".join(TABLE_SCHEMAS["envios_brutos"]).encode() + b"\n"
LINE = b"1,1,tx,5,2026-08-01,9.5,ok\n"


@pytest.fixture(autouse=True)
def small_blocks(spark):
    """Simulate large files by using small input splits whose boundaries fall inside values."""
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_500}):
        yield


def ingest_files(spark, ingest, tmp_path, files):
    source = tmp_path / "daily export"
    source.mkdir()
    for name, content in files.items():
        (source / name).write_bytes(content)
    return ingest(spark, str(source), str(tmp_path / "table"))


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_externally_written_csv_is_ingested_unchanged(spark, tmp_path, line_ending):
    rows = make_edge_case_rows("envios_brutos")
    for part in range(3):
        with open(
            tmp_path / f"part{part}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [TABLE_SCHEMAS["envios_brutos"], *rows[part::3]]
            )

    def to_expected(value):
        return (
            None
            if value == "" or (isinstance(value, float) and not math.isfinite(value))
            else value
        )

    result = ingest_shipments(spark, f"{tmp_path}/*.csv", str(tmp_path / "table"))
    assert result.row_count == len(rows)
    assert collect_sorted(result.rows) == sorted(
        tuple(map(to_expected, row)) for row in rows
    )


def test_multiline_field_resembling_records_is_not_split(spark, tmp_path):
    note = LINE * 400 + b'\n""quoted""\n'
    content = HEADER + b'2,1,tx,5,,,"' + note + b'"\n3,1,"a\nb",5,,,"c\nd"\n' + LINE
    result = ingest_files(spark, ingest_shipments, tmp_path, {"a.csv": content})
    assert collect_sorted(result.rows, "linha", "id_transacao", "status_entrega") == [
        (1, "tx", "ok"),
        (2, "tx", note.decode().replace('""', '"')),
        (3, "a\nb", "c\nd"),
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = "﻿Status_Entrega,note,LOTE,linha,ID_Transacao,id_cliente,data_envio,valor_frete_usd\né,x,2,1,t,3,d,4\n"
    result = ingest_files(
        spark,
        ingest_shipments,
        tmp_path,
        {"a.csv": HEADER, "b.csv.gz": gzip.compress(text.encode())},
    )
    assert collect_sorted(result.rows) == [(1, 2, "t", 3, "d", 4.0, "é")]


def test_missing_line_numbers_are_assigned_by_file_and_position(spark, tmp_path):
    header = "ID_Transacao,ID_Cliente,Data_Envio,Valor_Frete_USD,Status_Entrega\n"
    ids = {"b.csv": "zyx", "a.csv": "nm"}
    files = {
        name: (header + "".join(f"{tx_id},1,,,\n" for tx_id in tx_ids)).encode()
        for name, tx_ids in ids.items()
    }
    result = ingest_files(
        spark, partial(ingest_shipments, number_lines=True), tmp_path, files
    )
    assert result.rows.dtypes == list(TABLE_SCHEMAS["envios_brutos"].items())
    assert collect_sorted(result.rows, "linha", "id_transacao") == list(
        enumerate("nmzyx", 1)
    )


@pytest.mark.parametrize(
    "content",
    [
        HEADER + b"2,1,caf\xe9,5,2026-08-01,9.5,ok\n",
        HEADER + b"2,1,tx,five,2026-08-01,9.5,ok\n",
        HEADER + b"2,1,tx,5\n",
        HEADER + b"2,1,tx,5,2026-08-01,9.5,ok,extra\n",
        HEADER + b'2,1,"t"x",5,2026-08-01,9.5,ok\n',
        HEADER.replace(b"lote", b"other") + LINE,
        HEADER + LINE + b'2,1,tx,5,2026-08-01,9.5,"ok\n' + LINE + LINE,
        b"",
    ],
    ids=[
        "undecodable",
        "mistyped",
        "short row",
        "long row",
        "stray quote",
        "other header",
        "open quote",
        "empty",
    ],
)
def test_malformed_csv_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(
        SourceError, match=r"(?s)cannot read shipments from .*second\.csv"
    ):
        ingest_files(
            spark,
            ingest_shipments,
            tmp_path,
            {"first.csv": HEADER + LINE, "second.csv": content},
        )


def test_csv_handles_per_file_line_endings_bom_and_literal_quotes(spark, tmp_path):
    files = {
        "a.csv": (HEADER + b'1,1,tx,5,,,caixa 12" ok\n2,1,tx,5,,,tubo 3"\n').replace(
            b"\n", b"\r\n"
        ),
        "b.csv": b"\xef\xbb\xbf" + HEADER + b'3,1,t"x,5,,,"a\r\nb"\n\n4,1,tx,5,,,""""',
    }
    expected = [(1, 'caixa 12" ok'), (2, 'tubo 3"'), (3, "a\r\nb"), (4, '"')]
    assert (
        collect_sorted(
            ingest_files(spark, ingest_shipments, tmp_path, files).rows,
            "linha",
            "status_entrega",
        )
        == expected
    )


def test_first_record_per_shipment_is_flagged_across_input_splits(spark, tmp_path):
    rng = random.Random(7)
    files = {}
    expected = []
    seen = set()

    def escape_field(text):
        is_plain = not text.startswith('"') and not set(text) & set(",\r\n")
        return text if is_plain else '"' + text.replace('"', '""') + '"'

    for name in ("envios 1+1.csv", "envios_10.csv", "envios_2.csv"):
        files[name] = (
            b"ID_Transacao,ID_Cliente,Data_Envio,Valor_Frete_USD,Status_Entrega\n"
        )
        for position in range(1, 401):
            tx_id = rng.choice(
                ["", f"tx{rng.randrange(500)}", f"TX{rng.randrange(500)}"]
            )
            date, status = (
                "".join(rng.choices('a""",\n\n\r', k=rng.randrange(6)))
                for _ in range(2)
            )
            files[
                name
            ] += f"{tx_id},,{escape_field(date)},,{escape_field(status)}\n".encode()
            values = (tx_id or None, None, date or None, None, status or None)
            expected.append(
                (len(expected) + 1, name, position, *values, tx_id.lower() not in seen)
            )
            seen.add(tx_id.lower())
    assert (
        collect_sorted(
            ingest_files(spark, ingest_unnumbered_shipments, tmp_path, files).rows
        )
        == expected
    )


@pytest.mark.parametrize(
    ("ingest", "content"),
    [
        (ingest_shipments, HEADER + LINE),
        (ingest_unnumbered_shipments, HEADER + LINE),
        (ingest_customers, b"[{}]"),
    ],
    ids=["csv", "unnumbered csv", "json"],
)
def test_failed_ingest_preserves_existing_table(spark, tmp_path, ingest, content):
    before = collect_sorted(
        ingest_files(spark, ingest, tmp_path, {"export": content}).rows
    )
    (tmp_path / "daily export" / "export").write_bytes(content + b"rubbish")
    with pytest.raises(SourceError):
        ingest(spark, str(tmp_path / "daily export"), str(tmp_path / "table"))
    assert (
        len(before) == 1
        and collect_sorted(spark.read.parquet(str(tmp_path / "table"))) == before
    )


def test_missing_csv_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(SourceError, match="lacks id_cliente"):
        ingest_files(
            spark,
            ingest_shipments,
            tmp_path,
            {"a.csv": HEADER.replace(b"id_cliente,", b"")},
        )


@pytest.mark.parametrize("ingest", [ingest_shipments, ingest_customers])
def test_missing_or_empty_source_error_includes_path(spark, tmp_path, ingest):
    with pytest.raises(SourceError, match="nowhere"):
        ingest(spark, str(tmp_path / "nowhere"), str(tmp_path / "table"))
    with pytest.raises(SourceError, match="daily export"):
        ingest_files(spark, ingest, tmp_path, {})


def test_json_arrays_are_ingested_unchanged(spark, tmp_path):
    rows = make_edge_case_rows("clientes_crm")
    with_nulls = [dict(zip(TABLE_SCHEMAS["clientes_crm"], row)) for row in rows]
    without_nulls = [
        {name: value for name, value in record.items() if value is not None}
        for record in with_nulls
    ]
    files = {
        "escaped.json": json.dumps(with_nulls[::2], indent=2).encode(),
        "literal.json": json.dumps(
            without_nulls[1::2], indent=2, ensure_ascii=False
        ).encode(),
        "nobody.json": b"[]",
    }
    result = ingest_files(spark, ingest_customers, tmp_path, files)
    assert (collect_sorted(result.rows), result.row_count) == (sorted(rows), len(rows))


def test_single_line_json_array_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(8)
    names = [
        "".join(rng.choices('a}}{]["\\,:', k=rng.randrange(8))) for _ in range(400)
    ] + ["}" * 4_000]
    extras = [{}, {"address": {"city": {"name": "}"}, "phones": [{}, {"a": 1}]}}]
    elements = [
        {**rng.choice(extras), "cliente_id": key, "nome_completo": name}
        for key, name in enumerate(names)
    ]
    result = ingest_files(
        spark,
        ingest_customers,
        tmp_path,
        {"all.json": b"\xef\xbb\xbf" + json.dumps(elements).encode()},
    )
    assert collect_sorted(result.rows, "cliente_id", "nome_completo") == list(
        enumerate(names)
    )
    assert len(result.rows.inputFiles()) > 10


BAD_JSON = {
    "cut off": b'[{"cliente_id": 1}, {"clie',
    "cut off between elements": b'[{"cliente_id": 1}',
    "mistyped": b'[{"cliente_id": "one"}]',
    "undecodable": b'[{"nome_completo": "caf\xe9"}]',
    "no objects": b"[1, 2]",
    "trailing text": b'[{"cliente_id":1}],{"cliente_id":2}]',
    "trailing brace": b'[{"cliente_id":1}]}',
    "two arrays": b'[{"cliente_id":1}]\n[{"cliente_id":2}]',
    "bare objects": b'{"cliente_id":1}\n{"cliente_id":2}\n{"cliente_id":3}\n',
    "empty": b"",
}


@pytest.mark.parametrize("content", BAD_JSON.values(), ids=BAD_JSON)
def test_malformed_json_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(
        SourceError, match=r"(?s)cannot read customers from .*broken\.json"
    ):
        ingest_files(
            spark,
            ingest_customers,
            tmp_path,
            {"good.json": b'[{"cliente_id": 9}]', "broken.json": content},
        )


def test_csv_round_trip_distinguishes_null_from_empty_string(spark, tmp_path):
    df = make_df(spark, [(text, text) for text in TEXTS], first="string", last="string")
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_written_csv(spark, str(tmp_path / "out"), dict(df.dtypes))
    ) == collect_sorted(df)

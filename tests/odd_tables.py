"""Small source tables with edge-case values and hot keys. All content is synthetic test data."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.schemas import COMPRESSOR_INPUTS, PLANT_SENSORS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]


def to_mojibake(text: str) -> str:
    """Deliberately corrupt text by decoding its UTF-8 bytes as Latin-1."""
    return text.encode().decode("latin-1")


TEXTS = [
    *(None, "", " ", "null", "NA", "\\N", "007", "2026-08-01", "#note", "linha"),
    *("Em Trânsito", "EM TRÂNSITO", "em transito ", " âncora", "Ação", "Ação", "SÃO"),
    *(
        to_mojibake("Em Trânsito"),
        to_mojibake(to_mojibake("Ação")),
        to_mojibake("Ação") + " é",
        to_mojibake("Łódź"),
        to_mojibake("Łuk"),
    ),
    *("ﬁm™", "１２３", "Straße", "ø", "İ", "½ kg", "Москва", "東京", "𝐀😀", "�", "Ã€"),
    *(
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "old\rmac",
        "\ttab\n",
    ),
    "long é " * 300,
]

DATE_TEXTS = [
    *(
        None,
        "",
        "ontem",
        "ß",
        "31/02/2026",
        "29/02/2025",
        "01/08/26",
        "2026/08/01",
        "01-08-2026",
        "2026-13-01",
    ),
    *(
        "2026-08-01 10:00",
        " 2026-08-01",
        "2026-08-01\n",
        "0000-01-01",
        "01/01/0000",
        "12026-08-01",
        "2026-08",
    ),
    *(
        "29/02/2024",
        "1/8/2026",
        "01/08/2026",
        "2026-8-1",
        "０１／０８／２０２６",
        "2025-11-02",
        "2026-03-08",
    ),
]


def write_table(
    output_dir: Path | str,
    table_name: str,
    rows: Iterable[Sequence | dict],
    file: str | None = None,
) -> str:
    """Write rows to Parquet with the source table's schema. Rows are tuples, or dicts that may omit columns."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    path = f"{output_dir}/{file or table_name}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def _maybe_edge_case(
    rng: random.Random, value, edge_cases: Sequence, probability: float = 0.2
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_foreign_key(rng: random.Random, max_id: int) -> int | None:
    """Return a skewed foreign key: about a third are a single hot key, and some are null or orphaned."""
    return (
        7
        if rng.random() < 1 / 3
        else _maybe_edge_case(rng, rng.randint(1, max_id), [None, -1, 2**40], 0.15)
    )


def _random_date(rng: random.Random) -> date:
    return date(2025, 6, 1) + timedelta(rng.randrange(450))


def _random_amount(rng: random.Random) -> Decimal | None:
    edge_cases = [
        None,
        Decimal(0),
        Decimal("-10.00"),
        Decimal("10.00"),
        Decimal("99999999.99"),
    ]
    return _maybe_edge_case(rng, Decimal(rng.randint(1, 90_000)) / 100, edge_cases, 0.4)


def _generate_shipments(rng: random.Random) -> Iterable[tuple]:
    for line_number in range(1, 901):
        shipment_id = rng.choice(
            ["AÉR-{}", "aer-{}", to_mojibake("AÉR-{}"), " aer-{}"]
        ).format(rng.randrange(500))
        yield (
            line_number * 3,
            rng.randint(1, 4),
            (
                "HOT-1"
                if rng.random() < 1 / 3
                else _maybe_edge_case(rng, shipment_id, TEXTS, 0.15)
            ),
            _random_foreign_key(rng, 120),
            _maybe_edge_case(
                rng,
                _random_date(rng).strftime(rng.choice(["%Y-%m-%d", "%d/%m/%Y"])),
                DATE_TEXTS,
                0.3,
            ),
            _maybe_edge_case(
                rng,
                rng.randrange(20_000) / 100,
                [*NULL_AND_NON_FINITE, 0.0, -0.0, -12.5, 1e9],
            ),
            _maybe_edge_case(
                rng, rng.choice(["Entregue", "ENTREGUE", "Devolução"]), TEXTS, 0.4
            ),
        )


def _generate_crm(rng: random.Random) -> Iterable[tuple]:
    edge_case_tax_ids = [
        None,
        "",
        "isento",
        "123",
        "012.345.678-90",
        "01234567890",
        "０１２３４５６７８９０",
        "00.111.222/0001-33",
    ]
    for customer_id in range(1, 121):
        yield (
            customer_id,
            TEXTS[customer_id % len(TEXTS)],
            (
                "000.000.000-00"
                if customer_id % 3 == 0
                else _maybe_edge_case(
                    rng, f"{rng.randrange(10**11):011d}", edge_case_tax_ids, 0.5
                )
            ),
            rng.choice(["SP", "sp", "SP ", "RJ", "É", "", None]),
            rng.choice(["Ouro", "PRATA", to_mojibake("Âncora"), "", None]),
        )


def _generate_postings(rng: random.Random) -> Iterable[tuple]:
    for series_id in range(1, 41):
        for month in range(series_id % 5, series_id % 5 + series_id * 3 // 4):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 3])):
                day = date(2023 + month // 12, month % 12 + 1, rng.choice([1, 1, 28]))
                posting_date = _maybe_edge_case(rng, day, [None], 0.03)
                yield series_id, posting_date, _maybe_edge_case(
                    rng, rng.randint(-900, 9000) / 4, NULL_AND_NON_FINITE, 0.1
                )
    yield from [
        (50, None, 1.0),
        (51, date(2026, 1, 1), math.nan),
        (52, date(2026, 10, 31), 5.0),
    ]
    yield from [(53, date(2026, 1, 1), 1234567.0), (53, date(2026, 2, 1), 1234567.0)]


def make_reading(
    rng: random.Random,
    reading_id: int,
    compressor_id: int,
    event_time: datetime,
    delay: float,
) -> dict:
    """Build a telemetry reading with occasional null or non-finite inputs. Failures raise temperature and current."""
    is_failing = rng.random() < 0.3
    inputs = {
        name: _maybe_edge_case(
            rng, round(rng.gauss(10, 2), 3), NULL_AND_NON_FINITE, 0.02
        )
        for name in COMPRESSOR_INPUTS
    }
    return {
        **inputs,
        **{
            name: rng.gauss(80 + 8 * is_failing, 4)
            for name in COMPRESSOR_INPUTS
            if name.startswith(("temp", "corrente"))
        },
        "pressao_saida": _maybe_edge_case(
            rng, round(rng.uniform(5, 9), 2), [*NULL_AND_NON_FINITE, 7.125, -0.375]
        ),
        "vazao_medida": None if compressor_id % 2 else 3.0,
        "horas_total_operacao": _maybe_edge_case(rng, 987654321.5, [1e15], 0.004),
        "leitura_id": reading_id,
        "compressor_id": compressor_id,
        "horario_leitura": event_time,
        "recebido_em": event_time + timedelta(seconds=delay),
        "status_operacao": rng.choice([2, 7, 10, 14, 0, 6, 15, None]),
        "falha_7dias": _maybe_edge_case(rng, int(is_failing), [None, 2], 0.1),
    }


def _generate_readings(rng: random.Random) -> Iterable[dict]:
    """Yield five weeks of readings around a DST change, on a grid that produces timestamp ties and exact one-week gaps."""
    for reading_id in range(1, 601):
        compressor_id = 99 if reading_id == 1 else rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        event_time = datetime(2026, 2, 20, 2, 30) + timedelta(
            hours=6 * rng.randrange(140)
        )
        event_time += timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1, rng.randrange(10**10)])
        )
        delay = _maybe_edge_case(
            rng,
            rng.uniform(0, 5),
            [5, 5.000001, -40, -3 * 86400, 3 * 86400, 20 * 86400],
            0.3,
        )
        yield from [
            make_reading(rng, reading_id, compressor_id, event_time, delay)
        ] * _maybe_edge_case(rng, 1, [2, 3, 20], 0.05)


def _generate_samples(rng: random.Random) -> Iterable[dict]:
    for i in range(1, 501):
        is_failing = rng.random() < 0.1
        sensors = {
            name: _maybe_edge_case(
                rng, rng.gauss(5 + is_failing, 1), NULL_AND_NON_FINITE, 0.003
            )
            for name in PLANT_SENSORS
        }
        label = _maybe_edge_case(rng, int(is_failing), [None, 2, -1], 0.1)
        yield {
            **sensors,
            "sensor_19": rng.gauss(1e6, 1),
            "sensor_20": 0.1,
            "amostra_id": i * 7,
            "falha": label,
        }


def _generate_applications(rng: random.Random) -> Iterable[tuple]:
    for application_id in range(1, 601):
        income = rng.randrange(10, 90) * 100.0
        credit_score = rng.randrange(30, 95) * 10
        num_loans = rng.randrange(8)
        defaulted = rng.random() < 1 / (
            1 + math.exp(0.0003 * income + 0.005 * credit_score - 0.8 * num_loans)
        )
        yield (
            application_id,
            _maybe_edge_case(rng, income, [*NULL_AND_NON_FINITE, 0.0, -500.0], 0.1),
            _maybe_edge_case(rng, credit_score, [None], 0.03),
            _maybe_edge_case(rng, num_loans, [None], 0.03),
            _maybe_edge_case(rng, int(defaulted), [None, 2], 0.1),
        )
    yield from [
        (700, 9e9, 900, 0, 0),
        (701, 1000.0, 300, 5000, 1),
        (702, 3000.0, 300, 3, 1),
    ]


def _generate_records(rng: random.Random) -> Iterable[tuple]:
    edge_cases = [
        None,
        None,
        "",
        "dez",
        "0",
        "-0",
        "-5",
        "007",
        "+5",
        " 5",
        "5\n",
        "5.0",
        "1e3",
        "５",
        "-",
        "NaN",
    ]
    edge_cases += [
        str(2**31),
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "1",
        "9" * 400,
    ]
    for record_id in range(400):
        income = rng.randrange(1000, 9000)
        age = str(rng.randint(18, 90))
        label = _maybe_edge_case(rng, int(income > 5000), [None, 0, 1, 3], 0.1)
        row = (
            _maybe_edge_case(rng, record_id, [None, 1]),
            _maybe_edge_case(rng, age, edge_cases, 0.3),
            _maybe_edge_case(rng, str(income), edge_cases),
            label,
        )
        yield from [row] * _maybe_edge_case(rng, 1, [2, 5], 0.1)


def _generate_predictions(rng: random.Random) -> Iterable[tuple]:
    """Yield predictions for typical models and for degenerate ones: no labels, a single class or a constant score."""
    for prediction_id in range(1, 901):
        model_id = (
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]) if prediction_id > 8 else 8
        )
        score = rng.choice(
            [rng.random(), rng.randint(0, 100) / 100, rng.randint(0, 100) * 0.01]
        )
        label = _maybe_edge_case(rng, int(rng.random() < score), [None, 2], 0.1)
        score = _maybe_edge_case(
            rng,
            score,
            [*NULL_AND_NON_FINITE, -1.0, 1.5, -0.0, 0.0, 1.0, 0.5, 0.2, 0.35],
        )
        yield (
            prediction_id,
            model_id,
            datetime(2025, 1, 1) + timedelta(hours=rng.randrange(17_500)),
            {6: 0.5, 7: 0.3 + rng.randrange(40) * 1e-15}.get(model_id, score),
            {3: None, 4: 0, 5: 1}.get(model_id, label),
        )


def make_edge_case_rows(table_name: str) -> list:
    """Return a table's edge-case rows, shuffled but identical on every call."""
    rng = random.Random(table_name)
    generators = {
        "envios_brutos": _generate_shipments(rng),
        "clientes_crm": _generate_crm(rng),
        "oltp_clientes": (
            (
                n,
                TEXTS[n % len(TEXTS)],
                rng.choice(TEXTS),
                rng.choice(["SP", "sp", "", None]),
            )
            for n in range(1, 61)
        ),
        "oltp_produtos": (
            (
                n,
                rng.choice(TEXTS),
                rng.choice(["Som", "SOM", "", None]),
                _random_amount(rng),
            )
            for n in range(1, 81)
        ),
        "oltp_pedidos": (
            (
                n,
                _random_foreign_key(rng, 60),
                _maybe_edge_case(rng, _random_date(rng), [None], 0.05),
            )
            for n in range(1, 201)
        ),
        "oltp_itens_pedido": (
            (
                n,
                _random_foreign_key(rng, 200),
                _random_foreign_key(rng, 80),
                _maybe_edge_case(rng, 2, [None, 0, -3, 2**31 - 1]),
                _random_amount(rng),
            )
            for n in range(1, 601)
        ),
        "vendas_mensais": _generate_postings(rng),
        "leituras_compressor": _generate_readings(rng),
        "amostras_planta": _generate_samples(rng),
        "propostas_credito": _generate_applications(rng),
        "cadastros": _generate_records(rng),
        "predicoes": _generate_predictions(rng),
    }
    rows = list(generators[table_name])
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(output_dir: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        write_table(output_dir, table_name, make_edge_case_rows(table_name))
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        write_table(output_dir, table_name, [])
    return str(output_dir)

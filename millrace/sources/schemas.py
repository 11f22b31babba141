"""Explicit schemas for every source table. No job uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# Compressor sensor columns: pressures, discharge temperature, flow, power and current.
COMPRESSOR_SENSORS = (
    "pressao_saida",
    "pressao_saida_max",
    "pressao_saida_min",
    "pressao_saida_med",
    "pressao_interna",
    "pressao_interna_max",
    "pressao_interna_min",
    "pressao_interna_med",
    "temp_descarga",
    "temp_descarga_max",
    "temp_descarga_min",
    "temp_descarga_med",
    "vazao_min",
    "vazao_max",
    "vazao_med",
    "vazao_medida",
    "vazao_max_medida",
    "vazao_min_medida",
    "potencia_med",
    "potencia_max",
    "corrente_max",
    "corrente_med",
    "corrente_min",
    "corrente",
)

# Compressor hour meters: operating hours, hours under load and hours since each type of maintenance.
COMPRESSOR_HOUR_METERS = (
    "horas_total_operacao",
    "horas_carga",
    "horas_tubo_nylon",
    "horas_termostatica",
    "horas_reaperto_eletrica",
    "horas_limpeza",
    "horas_manutencao_ftr_ar",
    "horas_manutencao_ftr_oleo",
    "horas_manutencao_separador",
    "horas_manutencao_graxa_motor",
    "horas_manutencao_oleo",
)

COMPRESSOR_INPUTS = COMPRESSOR_SENSORS + COMPRESSOR_HOUR_METERS

PLANT_SENSORS = tuple(f"sensor_{number:02d}" for number in range(1, 21))

MONEY_TYPE = "decimal(10,2)"

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "envios_brutos": {
        "linha": "bigint",
        "lote": "int",
        "id_transacao": "string",
        "id_cliente": "bigint",
        "data_envio": "string",
        "valor_frete_usd": "double",
        "status_entrega": "string",
    },
    "clientes_crm": {
        "cliente_id": "bigint",
        "nome_completo": "string",
        "documento_cpf_cnpj": "string",
        "regiao_estado": "string",
        "categoria_conta": "string",
    },
    "oltp_clientes": {
        "cliente_id": "bigint",
        "nome": "string",
        "cidade": "string",
        "estado": "string",
    },
    "oltp_produtos": {
        "produto_id": "bigint",
        "nome_produto": "string",
        "categoria": "string",
        "preco_unitario": MONEY_TYPE,
    },
    "oltp_pedidos": {
        "pedido_id": "bigint",
        "cliente_id": "bigint",
        "data_pedido": "date",
    },
    "oltp_itens_pedido": {
        "item_id": "bigint",
        "pedido_id": "bigint",
        "produto_id": "bigint",
        "quantidade": "int",
        "valor_pago": MONEY_TYPE,
    },
    "vendas_mensais": {"serie_id": "bigint", "data_mes": "date", "vendas": "double"},
    "leituras_compressor": {
        "leitura_id": "bigint",
        "compressor_id": "bigint",
        "horario_leitura": "timestamp_ntz",
        "recebido_em": "timestamp_ntz",
        "status_operacao": "int",
        "contagem_falhas_criticas": "int",
        "contagem_falhas_nao_criticas": "int",
        **dict.fromkeys(COMPRESSOR_INPUTS, "double"),
        "falha_7dias": "int",
    },
    "amostras_planta": {
        "amostra_id": "bigint",
        **dict.fromkeys(PLANT_SENSORS, "double"),
        "falha": "int",
    },
    "propostas_credito": {
        "proposta_id": "bigint",
        "renda_mensal": "double",
        "score_credito": "int",
        "emprestimos_ativos": "int",
        "inadimplente": "int",
    },
    "cadastros": {
        "registro_id": "bigint",
        "idade": "string",
        "renda": "string",
        "rotulo": "int",
    },
    "predicoes": {
        "predicao_id": "bigint",
        "modelo_id": "bigint",
        "pontuado_em": "timestamp_ntz",
        "probabilidade": "double",
        "rotulo": "int",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def first_column(schema: Schema) -> str:
    """Return the name of the first column, which by convention is the table's key."""
    return next(iter(schema))

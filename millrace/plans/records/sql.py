"""DuckDB SQL reference implementations of the record queries, used to verify results in tests."""

COMPLETE_RECORDS = "SELECT registro_id, idade, renda, rotulo FROM cadastros WHERE idade || renda IS NOT NULL"

VALIDATED_RECORDS = """
SELECT *, coalesce(idade_int > 0 AND renda_int > 0, false) AS valid,
       CASE WHEN idade IS NULL THEN 'idade_null' WHEN idade_int IS NULL THEN 'idade_not_integer'
            WHEN idade_int < 1 THEN 'idade_not_positive'
            WHEN renda IS NULL THEN 'renda_null' WHEN renda_int IS NULL THEN 'renda_not_integer'
            WHEN renda_int < 1 THEN 'renda_not_positive' END AS reason
FROM (SELECT registro_id, idade, renda,
             CASE WHEN regexp_full_match(idade, '-?[0-9]+') THEN try_cast(idade AS BIGINT) END AS idade_int,
             CASE WHEN regexp_full_match(renda, '-?[0-9]+') THEN try_cast(renda AS BIGINT) END AS renda_int
      FROM cadastros)"""

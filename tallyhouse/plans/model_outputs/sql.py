"""Independent DuckDB SQL reference query for the evaluation job."""

from tallyhouse.plans.questions.sql import json_of_type, string_field, strip_whitespace

MODEL_EVAL_REGRESSIONS = f"""
WITH cases AS (
    SELECT {string_field("r", "suite")} AS suite, {string_field("r", "case")} AS name,
           if(json_type(r, '$.run') IN ('BIGINT', 'UBIGINT'), TRY_CAST(r ->> 'run' AS BIGINT), NULL) AS run,
           {strip_whitespace(string_field("r", "expected"))} AS expected,
           coalesce({strip_whitespace(string_field("r", "actual"))} = expected, false) AS ok
    FROM (SELECT *, {json_of_type("body", "OBJECT")} AS r FROM raw_payloads WHERE payload_kind = 'eval_record')
    WHERE suite IS NOT NULL AND name IS NOT NULL AND run IS NOT NULL AND expected IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY suite, run, name ORDER BY payload_id DESC) = 1),
linked AS (
    SELECT *, (SELECT max(p.run) FROM cases p WHERE p.suite = c.suite AND p.run < c.run) AS previous_run FROM cases c)
SELECT c.suite, c.run, count(*) AS cases, count(*) FILTER (c.ok) AS passed, avg(c.ok::INT) AS accuracy, previous_run,
       count(*) FILTER (p.ok AND NOT c.ok) AS regressed, count(*) FILTER (c.ok AND NOT p.ok) AS recovered
FROM linked c LEFT JOIN cases p ON p.suite = c.suite AND p.name = c.name AND p.run = previous_run GROUP BY ALL"""

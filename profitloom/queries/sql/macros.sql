-- How cells are read and how figures are divided and rounded. Arguments must not hold brackets or commas.
CREATE MACRO trimmed(cell) AS trim(cell, ' ' || chr(9) || chr(10) || chr(13));
CREATE MACRO as_number(cell) AS
    CASE WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
         THEN TRY_CAST(cell AS DECIMAL(18, 6))::DECIMAL(24, 6) END;
CREATE MACRO month_ranges(cell) AS
    regexp_extract_all(cell, '(0[1-9]|1[0-2])/[0-9]{2}/[0-9]{4}\s*-\s*[0-9]{2}/[0-9]{2}/[0-9]{4}');
CREATE MACRO range_period(found) AS make_date(substr(found, 7, 4)::INT, substr(found, 1, 2)::INT, 1);
CREATE MACRO months_after(origin, steps) AS (origin + to_months(steps::INT))::DATE;
CREATE MACRO divided(above, below) AS
    (above::DECIMAL(30, 6) * 1000000)::HUGEINT / nullif((below::DECIMAL(30, 6) * 1000000)::HUGEINT, 0) + 0;
CREATE MACRO cents(figure) AS CASE WHEN abs(figure) % 0.02 = 0.005 THEN trunc(figure, 2) ELSE round(figure, 2) END;
CREATE MACRO whole(figure) AS (CASE WHEN abs(figure) % 2 = 0.5 THEN trunc(figure) ELSE round(figure) END)::BIGINT;
-- above / below rounded half-even to a multiple of 1 / steps, in integer arithmetic.
CREATE MACRO rounded_ratio(above, below, steps) AS
    sign(above) * sign(below) * (
        (2 * steps * (abs(above) * 1000000)::HUGEINT + (abs(below) * 1000000)::HUGEINT)
            // nullif(2 * (abs(below) * 1000000)::HUGEINT, 0)
        - ((2 * steps * abs(above)) % nullif(4 * abs(below), 0) = abs(below))::INT
    ) / steps + 0;

extract_cells AS (
    SELECT line_id, file_name, line_no, header = names AS good_header,
        [if(cell IN ('', 'NA', 'NaN'), NULL, cell) FOR cell IN string_split(line_text, ',')] AS cells
    FROM extract_lines JOIN headers USING (file_name), required
    WHERE line_no > 1 AND line_text != ''
),
judged_lines AS (
    SELECT *,
        CASE WHEN NOT good_header THEN 'bad_header' WHEN len(cells) != 18 THEN 'bad_width'
            WHEN cells[1] IS NULL
                OR list_bool_or([NOT regexp_full_match(c, ' *[+-]?[0-9]+ *') FOR c IN [cells[1], cells[2], cells[18]]])
                OR list_bool_or([c IS NOT NULL AND try_cast(c AS BIGINT) IS NULL FOR c IN cells[1:2]])
                OR cells[18] IS NOT NULL AND try_cast(cells[18] AS INT) IS NULL
                OR list_bool_or([NOT regexp_full_match(c, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') FOR c IN cells[4:17]])
            THEN 'bad_value'
        END AS reject_reason,
        if(reject_reason IS NULL, cells, []) AS good
    FROM extract_cells
),
extract_rows AS (
    SELECT line_id, file_name, line_no, reject_reason,
        good[1]::BIGINT AS customer_id, good[2]::BIGINT AS age, good[3]::VARCHAR AS gender,
        good[4]::DOUBLE AS tenure_to_bank, good[5]::DOUBLE AS avg_casa_this_m,
        good[6]::DOUBLE AS avg_bal_amt_6mtd_fcy_casa, good[7]::DOUBLE AS avg_bal_amt_ytd_fcy_casa,
        good[8]::DOUBLE AS cr_amt_mtd_fcy_casa, good[9]::DOUBLE AS dr_amt_mtd_fcy_casa,
        good[10]::DOUBLE AS cr_amt_qtd_fcy_casa, good[11]::DOUBLE AS dr_amt_qtd_fcy_casa,
        good[12]::DOUBLE AS avg_loan_lmt, good[13]::DOUBLE AS max_loan_lmt,
        good[14]::DOUBLE AS max_loan_dsbr_amt, good[15]::DOUBLE AS avg_loan_duration,
        good[16]::DOUBLE AS avg_td_last_2m, good[17]::DOUBLE AS sum_td_this_m, good[18]::INT AS target
    FROM judged_lines
)

required AS (
    SELECT [
        'customer_id', 'age', 'gender', 'tenure_to_bank', 'avg_casa_this_m', 'avg_bal_amt_6mtd_fcy_casa',
        'avg_bal_amt_ytd_fcy_casa', 'cr_amt_mtd_fcy_casa', 'dr_amt_mtd_fcy_casa', 'cr_amt_qtd_fcy_casa',
        'dr_amt_qtd_fcy_casa', 'avg_loan_lmt', 'max_loan_lmt', 'max_loan_dsbr_amt', 'avg_loan_duration',
        'avg_td_last_2m', 'sum_td_this_m', 'target'
    ] AS names
),
headers AS (
    SELECT file_name, if(max(line_text) FILTER (line_no = 1) != '', string_split(max(line_text) FILTER (line_no = 1), ','), []) AS header,
        count(*) FILTER (line_no > 1 AND line_text != '') AS data_lines
    FROM extract_lines GROUP BY file_name
)

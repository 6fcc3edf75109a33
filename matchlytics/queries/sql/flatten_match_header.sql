WITH documents AS {{_first_documents}}
SELECT * FROM {{_header_rows}}

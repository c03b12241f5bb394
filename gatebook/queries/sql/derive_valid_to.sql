SELECT row_ref, created_at, valid_to AS sent_valid_to, created_at + INTERVAL 6 MONTH AS valid_to FROM user_imports

WITH typed AS (
    SELECT row_ref, s AS sent,
           CASE WHEN lower(trim(is_verified, ' ')) IN ('0', '1', 'false', 'true')
                THEN trim(is_verified, ' ')::BOOLEAN END AS is_verified,
           CASE WHEN regexp_full_match(trim(verification_token, ' '),
                                       '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                THEN lower(trim(verification_token, ' ')) END AS verification_token,
           CASE WHEN regexp_full_match(trim(verification_token_expiry, ' '),
                                       '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND trim(verification_token_expiry, ' ') >= '0001'
                THEN try_cast(trim(verification_token_expiry, ' ') AS TIMESTAMP) END AS verification_token_expiry,
           CASE WHEN lower(trim(is_active, ' ')) IN ('0', '1', 'false', 'true')
                THEN trim(is_active, ' ')::BOOLEAN END AS is_active,
           CASE WHEN lower(trim(is_locked_out, ' ')) IN ('0', '1', 'false', 'true')
                THEN trim(is_locked_out, ' ')::BOOLEAN END AS is_locked_out,
           CASE WHEN regexp_full_match(trim(created_at, ' '),
                                       '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND trim(created_at, ' ') >= '0001'
                THEN try_cast(trim(created_at, ' ') AS TIMESTAMP) END AS created_at,
           CASE WHEN regexp_full_match(trim(updated_at, ' '),
                                       '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND trim(updated_at, ' ') >= '0001'
                THEN try_cast(trim(updated_at, ' ') AS TIMESTAMP) END AS updated_at
    FROM signups s
)
SELECT * EXCLUDE (sent),
       concat_ws(',',
           CASE WHEN sent.created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END,
           CASE WHEN sent.is_active IS NOT NULL AND is_active IS NULL THEN 'is_active' END,
           CASE WHEN sent.is_locked_out IS NOT NULL AND is_locked_out IS NULL THEN 'is_locked_out' END,
           CASE WHEN sent.is_verified IS NOT NULL AND is_verified IS NULL THEN 'is_verified' END,
           CASE WHEN sent.updated_at IS NOT NULL AND updated_at IS NULL THEN 'updated_at' END,
           CASE WHEN sent.verification_token IS NOT NULL AND verification_token IS NULL
                THEN 'verification_token' END,
           CASE WHEN sent.verification_token_expiry IS NOT NULL AND verification_token_expiry IS NULL
                THEN 'verification_token_expiry' END) AS type_errors
FROM typed

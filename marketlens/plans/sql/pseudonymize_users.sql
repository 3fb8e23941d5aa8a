SELECT sha256(CAST(user_id AS VARCHAR)) AS user_hash, sha256(CAST(referred_by AS VARCHAR)) AS referrer_hash,
  signup_at, country, channel, birth_year FROM signups

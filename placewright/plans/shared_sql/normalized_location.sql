trim(regexp_replace(lower(location), '[^\p{L}\p{N}]+', ' ', 'g'), ' ')

-- The CRC-32 of each id as text, one bit at a time.
SELECT doc_id, xor(4294967295, list_reduce(
    [(ascii((doc_id::VARCHAR)[n // 8 + 1]) >> (n % 8))::BIGINT FOR n IN range(8 * length(doc_id::VARCHAR))],
    lambda crc, bits: xor(crc >> 1, (xor(crc, bits) & 1) * 3988292384),
    4294967295
)) AS checksum
FROM documents

SELECT DISTINCT i.seq AS install_seq, r.seq AS remove_seq, env_id, version_id,
       (epoch_us(r.ts) - epoch_us(i.ts)) // 1000 AS gap_ms
FROM install_request i JOIN install_request r USING (env_id, version_id)
WHERE i.op = 'INSTALL' AND r.op = 'REMOVE' AND r.ts > i.ts AND r.ts <= i.ts + INTERVAL 1 HOUR

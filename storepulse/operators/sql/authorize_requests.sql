-- Authorization of every distinct request; rejected requests lose their body.
SELECT DISTINCT request_id, received_at, endpoint, auth_status,
       CASE WHEN auth_status = 'authorized' THEN body END AS body
FROM (
  SELECT request_id, received_at, endpoint, body,
         CASE WHEN coalesce(sha256(coalesce(nullif(headers['x-webhook-secret'], ''),
                                            nullif(headers['X-Webhook-Secret'], ''),
                                            nullif(headers['X-WEBHOOK-SECRET'], ''))) = '548729b0c65a4172b20d61876b684f48e08cb4d2dfbc6278167235c1117033eb', false)
              THEN 'authorized' ELSE 'unauthorized' END AS auth_status
  FROM webhook_requests
)

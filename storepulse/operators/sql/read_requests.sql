-- Captured feedback requests as stored, copies kept.
SELECT request_id, received_at, endpoint, headers, body FROM webhook_requests
WHERE endpoint = 'customer-feedback'

-- The snapshot with each row's campaign.
SELECT s.*, ticker, trade_no, has_tranche, status AS key_status
FROM clean_snapshot s JOIN resolve_trade_keys USING (row_id)

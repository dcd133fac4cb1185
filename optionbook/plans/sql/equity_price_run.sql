SELECT * EXCLUDE (scope) FROM scoped_share_outcomes WHERE scope = 'all'

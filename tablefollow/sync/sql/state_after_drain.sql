WITH changes AS {{voter_backlog}} SELECT * FROM {{state_after_changes}}

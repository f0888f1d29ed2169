WITH changes AS {{first_voter_page}} SELECT * FROM {{state_after_changes}}

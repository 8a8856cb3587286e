WITH earlier AS ({{first_memberships}}), batch AS ({{later_memberships}})
{{membership_merge}}

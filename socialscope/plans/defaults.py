"""Default parameters of the jobs: the campaign's target group and mailing list."""

# The group a campaign drives members into, which is also the seed audience.
TARGET_GROUP = 143250877
# The mailing list measured by the campaign report (exact name, trailing space matters).
CAMPAIGN_LIST = "2017-11-29_similar_groups_tile_1_1"
SIMILAR_TOP_N = 10

from ordertide.cli import main

main()
